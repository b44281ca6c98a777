"""Streaming jobs for the film change feed. Rows may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.changes import UPDATE, filter_by_operation
from matinee.plans.audit.cost_log import log_updates
from matinee.plans.films.maintenance import merge_films
from matinee.sources.warehouse import Warehouse
from matinee.streaming.feeds import run_stream, read_feed


def stream_cost_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each incoming film update to the cost log exactly once and return the log."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    updates_df = filter_by_operation(
        read_feed(spark, data_dir, "film_change", files_per_batch), UPDATE
    )
    run_stream(
        updates_df,
        warehouse,
        "cost_audit",
        log_updates,
        poll_seconds,
        journal="cost_log",
    )
    return warehouse.table("cost_log").select(
        "seq",
        "log_id",
        "film_id",
        "title",
        "changed_at",
        "action",
        "old_cost",
        "new_cost",
    )


def stream_film_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge incoming film changes into the film table and return the films.

    A late change never overwrites a newer one, so it cannot restore a deleted film.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    changes_df = read_feed(spark, data_dir, "film_change", files_per_batch)
    run_stream(
        changes_df,
        warehouse,
        "film_merge",
        merge_films,
        poll_seconds,
        journal="film_version",
    )
    return warehouse.table("film").drop("popularity")
