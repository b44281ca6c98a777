"""Merge and purge jobs for the screening table, the largest in the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import date_literal
from matinee.operators.changes import DELETE, apply_changes, net_changes, row_images
from matinee.operators.groups import repeat_rows
from matinee.operators.joins import skew_join
from matinee.session import estimate_hash_tasks
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

PURGE = "purge"
PURGE_BEFORE = dt.date(2017, 1, 1)


def consume_screening_changes(
    warehouse: Warehouse, release: Release, feed: DataFrame
) -> DataFrame:
    """Return the net change for each screening, skipping changes that were already applied.

    The returned changes are recorded as applied in this release.
    """
    applied_versions = warehouse.near("screening_version", feed, "screening_id")
    changes = materialize(
        net_changes(feed.drop("changed_at"), "screening_id", applied_versions)
    )
    new_versions = changes.withColumnRenamed("seq", "last_seq")
    release.upsert("screening_version", new_versions, ["screening_id"])
    return changes


def get_affected_screenings(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the distinct stored rows matching ``changes``, with ``copies`` and the latest ``seq``.

    A table that is not yet partitioned by month needs a full rewrite, so its other screenings are
    also returned, with a null ``seq``. One shuffle by id serves both deduplication and the join.
    """
    stored = warehouse.table("screening")
    latest_seqs = changes.groupBy("screening_id").agg(F.max("seq").alias("seq"))
    copy_count = F.count("*").alias("copies")
    if warehouse.is_kept_by_month("screening"):
        candidates = warehouse.near("screening", changes, "screening_id")
        matched = skew_join(candidates, latest_seqs, "screening_id", "inner")
        return materialize(matched.groupBy(*matched.columns).agg(copy_count))
    if num_tasks := estimate_hash_tasks(
        warehouse.spark, warehouse.row_count("screening")
    ):
        stored, latest_seqs = (
            df.repartition(num_tasks, "screening_id") for df in (stored, latest_seqs)
        )
    deduplicated = stored.groupBy(*stored.columns).agg(copy_count)
    return materialize(deduplicated.join(latest_seqs, "screening_id", "left"))


def write_screening_changes(
    warehouse: Warehouse,
    release: Release,
    changes: DataFrame,
    images: DataFrame | None = None,
    affected: DataFrame | None = None,
) -> None:
    """Apply one change per screening, rewriting only the affected partitions.

    A table that is not yet partitioned by month is deduplicated and rewritten with that layout.
    ``images`` holds the row images of the individual changes, if several were collapsed into one.
    ``affected`` is an optional precomputed result of ``get_affected_screenings`` for a batch that
    includes these changes.
    """
    if warehouse.is_kept_by_month("screening"):
        release.apply("screening", changes, "screening_id", images=images)
        return
    columns = warehouse.table("screening").columns
    has_change = F.isnotnull("seq")
    upserts = changes.filter(F.col("op") != DELETE)
    if affected is None:
        affected = get_affected_screenings(warehouse, changes)
        updated = upserts.select(columns)
    else:
        updated = apply_changes(
            affected.filter(has_change).select(columns), changes, "screening_id"
        )
    if images is None:
        images = row_images(
            repeat_rows(affected.filter(has_change), "copies", "copy"), upserts
        )
    release.record("screening", images)
    merged = affected.filter(~has_change).select(columns).unionByName(updated)
    release.load("screening", merged, month_of="screening_date")


def purge(release: Release, before: dt.date) -> None:
    """Delete screenings dated earlier than ``before``."""
    release.delete_where("screening", F.col("screening_date") < date_literal(before))


def read_screenings_between(
    warehouse: Warehouse, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Read screenings in an inclusive date range, pruning month partitions where available."""
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    months = [
        f"{month // 12:04d}-{month % 12 + 1:02d}"
        for month in range(start_month, end_month + 1)
    ]
    is_partitioned = warehouse.is_kept_by_month("screening")
    return warehouse.table("screening", months if is_partitioned else None).filter(
        F.col("screening_date").between(
            date_literal(start_date), date_literal(end_date)
        )
    )


def merge_screening_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the screening table, which is partitioned by month.

    The change with the highest ``seq`` per screening is applied; daily limits are not checked. The
    first merge deduplicates and partitions the table. Later merges rewrite only the affected
    months. Returns the table with each row's ``last_seq``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause="screening_feed") as release:
        changes = consume_screening_changes(
            warehouse, release, warehouse.table("screening_change")
        )
        write_screening_changes(warehouse, release, changes)
    return skew_join(
        warehouse.table("screening"),
        warehouse.table("screening_version"),
        "screening_id",
    )


def purge_old_screenings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    before: dt.date = PURGE_BEFORE,
) -> DataFrame:
    """Delete screenings dated before a cutoff and return the rest, including undated ones.

    If the table is partitioned by month, only rows in the cutoff month are rewritten.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=PURGE) as release:
        purge(release, before)
    return warehouse.table("screening")
