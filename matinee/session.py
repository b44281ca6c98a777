"""Spark session configuration and helpers for sizing tasks and partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.matinee.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Rows per hash aggregation or join task, as a multiple of the rows per order-dependent task.
HASHED_ROWS_FACTOR = 4

# Rows per task that only scans and shuffles, as a multiple of the rows per hash task.
SCANNED_ROWS_FACTOR = 4
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

ROWS_PER_PARTITION_SETTING = "spark.matinee.rowsPerPartition"
SMALLEST_PARTITION_ROWS = 60_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a hot key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily runs, streams and iterative jobs reuse more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streaming micro-batches share generated code and Python workers with the rest of the job.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("matinee").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which order-dependent operators split a group across tasks."""
    num_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    if num_rows < 1:
        raise ValueError(f"{ROWS_PER_TASK_SETTING} must be at least 1, not {num_rows}")
    return num_rows


def hashed_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows in one task's hash table."""
    return HASHED_ROWS_FACTOR * rows_per_task(spark)


def estimate_hash_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the tasks needed to hold ``num_rows`` in hash tables, or return 0 if one is enough.

    Spark sizes tasks by compressed bytes, and narrow rows of ids take many times that in memory.
    """
    required_tasks = math.ceil(num_rows / hashed_rows_per_task(spark))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 0
    )


@contextmanager
def short_scans(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily size the session's file splits for ``tasks`` (see ``estimate_hash_tasks``).

    A scan that feeds a wide shuffle sorts its rows in memory, and a default-sized split holds
    tens of millions of narrow rows. Splits are only made smaller, down to one row group.
    """
    previous_setting = spark.conf.get(SCAN_TASKS_SETTING, None)
    configured_tasks = previous_setting or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    required_tasks = math.ceil(tasks / SCANNED_ROWS_FACTOR)
    if required_tasks <= int(configured_tasks or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(SCAN_TASKS_SETTING, str(required_tasks))
    try:
        yield
    finally:
        if previous_setting is None:
            spark.conf.unset(SCAN_TASKS_SETTING)
        else:
            spark.conf.set(SCAN_TASKS_SETTING, previous_setting)


def rows_per_partition(spark: SparkSession, table_rows: int) -> int:
    """Return the target row count for a table's key range partitions, each rewritten as a whole.

    Unless configured, both the size and the number of partitions grow with the square root of the
    table's row count. A trillion rows give about 16,000 partitions.
    """
    default_rows = max(SMALLEST_PARTITION_ROWS, 64 * math.isqrt(table_rows))
    num_rows = int(spark.conf.get(ROWS_PER_PARTITION_SETTING, str(default_rows)))
    if num_rows < 1:
        raise ValueError(
            f"{ROWS_PER_PARTITION_SETTING} must be at least 1, not {num_rows}"
        )
    return num_rows


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that produce far more rows than they read."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
