"""Historical reports derived from the film change feed.

These jobs replay the feed from the beginning, so the film table must be the feed's initial
snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.dates import month_start
from matinee.functions.rules import first_match, is_true
from matinee.operators.changes import DELETE, INSERT, UPDATE, filter_by_operation
from matinee.operators.groups import last_per_key
from matinee.operators.running import as_of_join, with_running_aggregates
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse


def _build_film_timeline(
    warehouse: Warehouse, tracked_cols: list[str], passthrough_cols: list[str]
) -> DataFrame:
    """Return each film's snapshot row, with a null ``seq``, followed by its deduplicated changes.

    ``present`` indicates whether the film exists after the row. ``before`` holds the previous row's
    ``present`` and ``tracked_cols`` values, and is null for a film's first row.
    """
    changes = filter_by_operation(warehouse.table("film_change"))
    changes = changes.select(
        "film_id", "seq", "op", *tracked_cols, *passthrough_cols
    ).distinct()
    timeline = (
        warehouse.table("film")
        .select("film_id", *tracked_cols)
        .unionByName(changes, allowMissingColumns=True)
        .withColumn("present", ~F.col("op").eqNullSafe(DELETE))
    )
    return with_running_aggregates(
        timeline, "film_id", "seq", lasts={"before": F.struct("present", *tracked_cols)}
    )


def check_audit_chain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find film changes that are inconsistent with the previous state, a sign of gaps in the feed.

    ``problem`` is already_present for an insert of an existing film, missing_film for an update or
    delete of a nonexistent film, and stale_image if the old title or cost differs from the last
    known value.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    timeline = _build_film_timeline(
        warehouse, ["title", "cost"], ["old_title", "old_cost"]
    )
    was_present = is_true("before.present")
    is_insert = F.col("op") == INSERT
    same_title = F.col("old_title").eqNullSafe(F.col("before.title"))
    same_cost = F.col("old_cost").eqNullSafe(F.col("before.cost"))
    problem = first_match(
        {
            "already_present": is_insert & was_present,
            "missing_film": ~is_insert & ~was_present,
            "stale_image": ~is_insert & ~(same_title & same_cost),
        }
    )
    return timeline.select(
        "seq",
        "film_id",
        problem.alias("problem"),
        F.when(was_present, F.col("before.cost")).alias("expected_cost"),
        "old_cost",
    ).dropna(subset="problem")


def film_cost_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each film's cost history as numbered versions with validity ranges (SCD Type 2).

    The snapshot cost is the first version and has a null start; the current version has a null end.
    An update that leaves the cost unchanged opens no version, and a delete only closes one.
    """
    timeline = _build_film_timeline(
        Warehouse(spark, data_dir, warehouse_dir), ["cost"], ["changed_at"]
    )
    is_present = F.col("present")
    was_present = is_true("before.present")
    cost_changed = ~F.col("cost").eqNullSafe(F.col("before.cost"))
    transitions = timeline.filter(
        (is_present != was_present) | (is_present & cost_changed)
    ).select(
        "film_id",
        "seq",
        "changed_at",
        "cost",
        is_present.alias("opens"),
        was_present.alias("closes"),
    )
    transitions = with_running_aggregates(
        materialize(transitions),
        "film_id",
        "seq",
        sums={"opened": F.col("opens").cast("int")},
    )
    # A transition closes the previous version, opens the next one, or both.
    is_start = F.col("is_start")
    boundaries = transitions.withColumn("is_start", F.explode(F.lit([False, True])))
    boundaries = boundaries.filter(
        F.when(is_start, F.col("opens")).otherwise(F.col("closes"))
    )
    version_no = (F.col("opened") + is_start.cast("int")).cast("int")
    return boundaries.groupBy("film_id", version_no.alias("version_no")).agg(
        F.max(F.when(is_start, F.col("cost"))).alias("cost"),
        F.max(F.when(is_start, F.col("seq"))).alias("from_seq"),
        F.max(F.when(~is_start, F.col("seq"))).alias("to_seq"),
        F.max(F.when(is_start, F.col("changed_at"))).alias("valid_from"),
        F.max(F.when(~is_start, F.col("changed_at"))).alias("valid_to"),
    )


def screening_cost_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each dated screening to its film's cost as of the start of that day.

    ``source_seq`` identifies the change that set the cost, and is null for the snapshot cost.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    # Only the last change of each day applies, effective from the next day.
    changes = filter_by_operation(read_table("film_change")).select(
        "film_id",
        F.date_add(F.to_date("changed_at"), 1).alias("screening_date"),
        F.struct("changed_at", "seq").alias("moment"),
        F.when(F.col("op") != DELETE, F.col("cost")).alias("cost"),
        F.col("seq").alias("source_seq"),
    )
    versions = (
        last_per_key(changes, ["film_id", "screening_date"], "moment")
        .drop("moment")
        .unionByName(
            read_table("film").select("film_id", "cost"), allowMissingColumns=True
        )
    )
    screenings = read_table("screening").select(
        "screening_id", "film_id", "screening_date"
    )
    return as_of_join(
        screenings.dropna().distinct(),
        versions,
        "film_id",
        "screening_date",
        "screening_id",
    )


def studio_monthly_cost_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the updates that changed a film's cost by studio and month.

    Changes from or to a null cost are counted separately and excluded from ``net_change``.
    """
    feed = Warehouse(spark, data_dir, warehouse_dir).table("film_change")
    cost_delta = F.col("change")
    return (
        filter_by_operation(feed, UPDATE)
        .filter(~F.col("cost").eqNullSafe(F.col("old_cost")))
        .select(
            "seq",
            "film_id",
            "studio_id",
            month_start("changed_at").alias("month_start"),
            (F.col("cost") - F.col("old_cost")).alias("change"),
        )
        .distinct()
        .groupBy("studio_id", "month_start")
        .agg(
            F.count_if(cost_delta > 0).alias("increases"),
            F.count_if(cost_delta < 0).alias("decreases"),
            F.count_if(cost_delta.isNull()).alias("unknown_changes"),
            F.countDistinct("film_id").alias("films"),
            coalesce_zero(F.sum(cost_delta)).alias("net_change"),
        )
    )
