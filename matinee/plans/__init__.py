"""Batch jobs, organized by domain.

Every job is a function ``(spark, data_dir, warehouse_dir=None, *, options) -> DataFrame``. It
reads the extracts in ``data_dir``, overlaid with any data published in ``warehouse_dir``. A job
that modifies tables publishes them there and returns its report; without a ``warehouse_dir`` it
performs a dry run.
"""
