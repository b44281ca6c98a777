"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written result survives the loss of any executor, ends the lineage of an iterative job, can be
read by column, and has a measured size from which Spark decides whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matinee.sources.files import ManagedDirectory

# No reader checks for the _SUCCESS marker, and skipping it saves one file per write.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_application_folders: dict[str, ManagedDirectory] = {}
_scope_folder: ContextVar[ManagedDirectory | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> ManagedDirectory:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = ManagedDirectory(spark, get_checkpoint_folder(spark), "matinee")
        app_dir.remove_on_exit()
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]


def new_application_temp_path(spark: SparkSession) -> str:
    """Return a unique path for temporary output that is deleted when the application exits."""
    return f"{_get_application_folder(spark).path}/trial-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized inside the block on exit, even if it raises."""
    scope_dir = ManagedDirectory(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{(_scope_folder.get() or _get_application_folder(spark)).path}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back.

    The files last until the enclosing ``scratch_scope`` exits, or else until the application does.
    """
    path = _new_scratch_path(df.sparkSession)
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it, followed by the ``aggregates`` observed during the write.

    This needs no extra Spark job. The metrics are collected in the final stage, where retries are
    not double-counted.
    """
    observation = Observation()
    metrics = {f"value_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return df, *map(observation.get.get, metrics)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metrics(df, F.count("*"))


def stage(df: DataFrame, stage_number: Column) -> dict[int, DataFrame]:
    """Write ``df`` partitioned by ``stage_number`` and return a DataFrame per stage, in order.

    Iterating over the partitions reads each row once; filtering would need a full scan per stage.
    """
    spark = df.sparkSession
    observation = Observation()
    path = _new_scratch_path(spark)
    staged_df = df.withColumn("stage", stage_number).hint("rebalance", "stage")
    observed_df = staged_df.observe(observation, F.collect_set("stage").alias("stages"))
    observed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy="stage"
    )
    reader = spark.read.schema(df.schema)
    return {
        n: reader.parquet(f"{path}/stage={n}")
        for n in sorted(observation.get["stages"])
    }
