"""Structured Streaming versions of the jobs that process changes and calls.

Stream state is stored in the published tables. Each micro-batch is committed as one warehouse
release that also records which rows were processed, so replaying a batch after a restart or
redelivering a row is idempotent. There are no watermarks, so late rows are never dropped.
"""
