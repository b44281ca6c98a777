"""Operators that turn raw text, web pages, chats and embeddings into training data.

Each operator reads only the columns listed in its docstring. Operators that filter or upsample
documents pass all other columns through unchanged, regardless of name. Intermediate results are
materialized in the shared scratch directory, so losing an executor only reruns its tasks.

Nothing else in the library depends on this package.
"""
