"""Read-only reports that compare the screening schedule with the daily capacity limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join
from matinee.plans.screenings.guards import (
    CINEMA_DAY_KEY,
    MAX_PER_DAY,
    UPDATE_JOURNAL,
    count_daily_screenings,
    evaluate_placements,
    get_pending_placements,
)
from matinee.sources.warehouse import Warehouse


def _cinema_date_window() -> WindowSpec:
    """Return a window partitioned by cinema and ordered by date.

    After aggregation, a partition has at most one row per day regardless of screening volume.
    """
    return Window.partitionBy("cinema_id").orderBy("screening_date")


def _build_violation(
    violation_type: str, from_date: Column, to_date: Column, screening_count: Column
) -> Column:
    return F.struct(
        from_date.alias("from_date"),
        to_date.alias("to_date"),
        F.lit(violation_type).alias("problem"),
        screening_count.cast("long").alias("screenings"),
    )


def check_daily_capacity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_per_day: int = MAX_PER_DAY,
) -> DataFrame:
    """Report violations of the daily limits in the stored schedule.

    Returns one row per day over capacity and one per gap between a cinema's screening dates.
    """
    daily_counts = count_daily_screenings(
        Warehouse(spark, data_dir, warehouse_dir).table("screening")
    )
    day = F.col("screening_date")
    capacity_violation = _build_violation("overfull", day, day, F.col("day_count"))
    gap_violation = _build_violation(
        "empty", F.date_add("previous", 1), F.date_sub(day, 1), F.lit(0)
    )
    violations = F.array(
        F.when(F.col("day_count") > max_per_day, capacity_violation),
        F.when(F.datediff(day, "previous") > 1, gap_violation),
    )
    return (
        daily_counts.withColumn("previous", F.lag(day).over(_cinema_date_window()))
        .select("cinema_id", F.inline(violations))
        .dropna(subset="problem")
    )


def suggest_screening_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_per_day: int = MAX_PER_DAY,
) -> DataFrame:
    """Suggest the next available day for requests that were or would be rejected for capacity.

    A day is available if the cinema has capacity after the accepted arrivals, so the requested day
    itself may be suggested. Slots are not reserved, so several requests can get the same day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    screening = warehouse.table("screening")
    decisions = evaluate_placements(
        get_pending_placements(warehouse), screening, max_per_day
    )
    arrivals = decisions.filter(F.col("request_kind") == "arrival")
    full_days = (
        count_daily_screenings(screening)
        .union(arrivals.filter("accepted").select(*CINEMA_DAY_KEY, F.lit(1)))
        .groupBy(*CINEMA_DAY_KEY)
        .agg(F.sum("day_count").alias("day_count"))
        .filter(F.col("day_count") >= max_per_day)
    )
    # Gaps and islands: date minus row number is constant across consecutive full days.
    island_id = F.unix_date("screening_date") - F.row_number().over(
        _cinema_date_window()
    )
    last_full_date = F.max("screening_date").over(
        Window.partitionBy("cinema_id", "stretch")
    )
    next_available_days = full_days.withColumn("stretch", island_id).select(
        *CINEMA_DAY_KEY, F.date_add(last_full_date, 1).alias("suggested_date")
    )
    if UPDATE_JOURNAL in warehouse.stored:
        decisions = decisions.unionByName(warehouse.table(UPDATE_JOURNAL))
    rejected_arrivals = decisions.filter(
        (F.col("request_kind") == "arrival") & ~F.col("accepted")
    )
    suggested_date = F.coalesce("suggested_date", "screening_date").alias(
        "suggested_date"
    )
    return skew_join(rejected_arrivals, next_available_days, CINEMA_DAY_KEY).select(
        "seq", "screening_id", *CINEMA_DAY_KEY, suggested_date
    )
