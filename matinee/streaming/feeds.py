"""Stream a feed: either a single Parquet file or a directory of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ranges import range_bucket_index
from matinee.plans.requests import record_late_rows
from matinee.sources.extracts import extract_path
from matinee.sources.schemas import declared_schema
from matinee.sources.scratch import scratch_scope, stage
from matinee.sources.warehouse import ReleaseConflict, Warehouse

# Maximum number of times a batch is retried after a commit conflict with a concurrent job.
MAX_CONFLICT_RETRIES = 5

BatchHandler = Callable[[Warehouse, DataFrame], None]
SetupHook = Callable[[Warehouse], None]


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream using its declared schema, oldest files first."""
    reader = spark.readStream.schema(declared_schema(feed))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(extract_path(data_dir, "{" + feed + "}"))


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    poll_seconds: int | None = None,
    *,
    journal: str = "",
    prepare: SetupHook | None = None,
) -> None:
    """Pass each new micro-batch to ``handler``, resuming from the checkpoint of stream ``name``.

    Returns once all available files are processed. With ``poll_seconds``, it keeps polling for
    new files until interrupted.

    Spark's checkpoint is valid only until the ``journal`` table, where the handler records its
    progress, is reset. Each generation of that table therefore has its own checkpoint: after a
    load, even one made while it is running, the stream calls ``prepare`` again and restarts from
    the first file.
    """
    last_generation = None
    while last_generation != (generation := warehouse.generation(journal)):
        if prepare:
            _retry_on_conflict(warehouse, prepare)
        checkpoint_dir = f"{warehouse.root}/streams/{name}/{generation:010d}"
        _run_stream_until_reload(
            stream_df,
            warehouse,
            handler,
            poll_seconds,
            checkpoint_dir,
            journal,
            generation,
        )
        last_generation = generation
        warehouse.refresh()


def _retry_on_conflict(warehouse: Warehouse, operation: SetupHook) -> None:
    def attempt() -> None:
        warehouse.refresh()
        with scratch_scope(warehouse.spark):
            operation(warehouse)

    for _ in range(MAX_CONFLICT_RETRIES):
        with suppress(ReleaseConflict):
            return attempt()
    return attempt()


def _run_stream_until_reload(
    stream_df: DataFrame,
    warehouse: Warehouse,
    handler: BatchHandler,
    poll_seconds: int | None,
    checkpoint_dir: str,
    journal: str,
    generation: int,
) -> None:
    warehouse_lock = Lock()

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def handle_unless_reloaded(current_warehouse: Warehouse) -> None:
            if current_warehouse.generation(journal) == generation:
                handler(current_warehouse, batch_df)

        with warehouse_lock:
            _retry_on_conflict(warehouse, handle_unless_reloaded)

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if poll_seconds:
        query = writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    else:
        query = writer.trigger(availableNow=True).start()
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            with warehouse_lock:
                warehouse.refresh()
                if warehouse.generation(journal) != generation:
                    return
        query.awaitTermination()
    finally:
        query.stop()


def run_ordered_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    *,
    journal: str,
    key: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    prepare: SetupHook | None = None,
) -> None:
    """Call ``run_stream`` on a feed whose rows must be processed in ``key`` order.

    ``stream_df`` must read all available files in each trigger. Rows are processed in key ranges,
    each about the size of ``files_per_batch`` files and committed separately, so results depend
    on neither that setting nor the row order in the files. A row that arrives after a higher key
    is already in the ``journal`` is processed on arrival and recorded in the late_row table.
    """

    def handle_in_ranges(warehouse: Warehouse, batch_df: DataFrame) -> None:
        record_late_rows(batch_df, warehouse, journal, key)
        for range_df in _split_into_key_ranges(batch_df, key, files_per_batch):
            with scratch_scope(warehouse.spark):
                handler(warehouse, range_df)

    with_file_df = stream_df.withColumn("_file", F.col("_metadata.file_path"))
    run_stream(
        with_file_df,
        warehouse,
        name,
        handle_in_ranges,
        poll_seconds,
        journal=journal,
        prepare=prepare,
    )


def _split_into_key_ranges(
    backlog_df: DataFrame, key: str, files_per_range: int | None
) -> list[DataFrame]:
    """Split the backlog into ascending key ranges, staged once so each reads only its own rows."""
    df = backlog_df.drop("_file")
    num_ranges = files_per_range and -(
        -backlog_df.select("_file").distinct().count() // files_per_range
    )
    if not num_ranges or num_ranges == 1:
        return [df]
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(
        set(map(int, df.approxQuantile(key, probabilities, 0.1 / num_ranges)))
    )
    return list(stage(df, range_bucket_index(F.col(key), boundaries)).values())
