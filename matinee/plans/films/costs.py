"""Film cost reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import (
    coalesce_zero,
    percentage,
    integer_divide,
    truncated_mean,
    to_decimal38,
)
from matinee.functions.dates import date_literal
from matinee.functions.text import BINARY_COLLATION
from matinee.operators.joins import skew_join, cross_join_axes
from matinee.operators.names import with_collation
from matinee.plans.films.limits import QUOTA, RECENT_SINCE
from matinee.plans.requests import get_calls_by_type
from matinee.sources.warehouse import Warehouse

# Status codes for mean-cost queries.
ANSWERED, NO_FILMS = 0, -2

# A double represents every integer up to this magnitude exactly.
EXACT_IN_DOUBLE = 1 << 53


class CostWindow(NamedTuple):
    """A cost limit and an inclusive range of screening dates."""

    cost_limit: int
    first_day: dt.date
    last_day: dt.date


COST_WINDOWS = (
    CostWindow(80_000, dt.date(1950, 1, 1), dt.date(2018, 12, 21)),
    CostWindow(70_000, dt.date(2017, 1, 1), dt.date(2018, 12, 21)),
)


def compute_mean_costs(
    queries: DataFrame,
    film: DataFrame,
    genre: DataFrame,
    studio: DataFrame,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Compute the mean cost per distinct ``genre_name`` and ``studio_name``, one row per studio."""
    queries = queries.select("genre_name", "studio_name").distinct()
    queries, genre, studio = (
        with_collation(df, collation) for df in (queries, genre, studio)
    )
    totals = film.groupBy("studio_id", "genre_id").agg(
        F.sum(to_decimal38("cost")).alias("total"), F.count("cost").alias("costs")
    )
    mean_costs = (
        skew_join(totals, genre, "genre_id", "inner")
        .groupBy("studio_id", "genre_name")
        .agg(integer_divide(F.sum("total"), F.sum("costs")).alias("avg_cost"))
    )
    resolved_queries = skew_join(queries, studio, "studio_name")
    status = F.when(F.col("avg_cost").isNull(), NO_FILMS).otherwise(ANSWERED)
    return skew_join(resolved_queries, mean_costs, ["studio_id", "genre_name"]).select(
        *(F.col(name).cast("string") for name in queries.columns),
        "studio_id",
        "avg_cost",
        status.alias("status"),
    )


def avg_cost_by_genre_studio(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Compute the mean film cost for each logged genre and studio query.

    Genres that share a name are aggregated together; studios that share one get a row each. The
    status is -2 if there are no costs to average, else 0. Names are matched using ``collation``
    and returned as spelled in the query.
    """
    table = Warehouse(spark, data_dir, warehouse_dir).table
    queries = get_calls_by_type(table("routine_call"), "avg_cost")
    return compute_mean_costs(
        queries, table("film"), table("genre"), table("studio"), collation
    )


def cheap_film_share(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    windows: Sequence[CostWindow] = COST_WINDOWS,
) -> DataFrame:
    """Compute the share of each window's films below its cost limit, by actor birth month.

    A film counts under the birth month of each of its actors; films with a null cost count only
    toward the total. Each window yields twelve rows, and all windows share one scan of each table.
    """
    table = Warehouse(spark, data_dir, warehouse_dir).table

    def screened_between(first_day: dt.date, last_day: dt.date) -> Column:
        return F.col("screening_date").between(
            date_literal(first_day), date_literal(last_day)
        )

    def build_counts(index: int, cheap_count: Column, total_count: Column) -> Column:
        return F.struct(
            F.lit(index).alias("window"),
            F.lit(windows[index].cost_limit).cast("long").alias("cost_limit"),
            cheap_count.alias("cheap"),
            total_count.alias("total"),
        )

    in_overall_range = screened_between(
        min(window.first_day for window in windows),
        max(window.last_day for window in windows),
    )
    screened_flags = []
    window_counts = []
    zero_counts = []
    for index, (cost_limit, first_day, last_day) in enumerate(windows):
        flag_col = f"shown_{index}"
        screened_flags.append(
            F.bool_or(screened_between(first_day, last_day)).alias(flag_col)
        )
        cheap_count = F.count_if(F.col(flag_col) & (F.col("cost") < cost_limit))
        window_counts.append(build_counts(index, cheap_count, F.count_if(flag_col)))
        zero_counts.append(build_counts(index, F.lit(0), F.lit(0)))

    # Encode birth months as a bitmask, so a cast of any size reduces to one integer per film.
    birth_months = (
        skew_join(
            table("film_cast"),
            table("actor").dropna(subset="birth_date"),
            "actor_id",
            "inner",
        )
        .groupBy("film_id")
        .agg(F.bit_or(F.expr("shiftleft(1, month(birth_date))")).alias("months"))
    )
    screened_films = (
        table("screening")
        .filter(in_overall_range)
        .groupBy("film_id")
        .agg(*screened_flags)
    )
    all_months = F.explode(F.sequence(F.lit(1), F.lit(12)))
    monthly_counts = (
        table("film")
        .join(screened_films, "film_id")
        .join(birth_months, "film_id")
        .groupBy("months")
        .agg(F.array(*window_counts).alias("tallies"))
        .withColumn("birth_month", all_months)
        .filter(F.bit_get("months", "birth_month") == 1)
        .select("birth_month", F.inline("tallies"))
    )
    calendar = spark.range(1, numPartitions=1).select(all_months.alias("birth_month"))
    return (
        monthly_counts.unionByName(
            calendar.select("birth_month", F.inline(F.array(*zero_counts)))
        )
        .groupBy("window", "cost_limit", "birth_month")
        .agg(F.sum("cheap").alias("cheap"), F.sum("total").alias("total"))
        .withColumn("pct", percentage(F.col("cheap"), F.col("total")))
        .drop("window")
    )


def studio_genre_quota_grid(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    quota: int = QUOTA,
    recent_since: int = RECENT_SINCE,
) -> DataFrame:
    """Report film counts, mean cost and quota status for every studio and genre combination."""
    table = Warehouse(spark, data_dir, warehouse_dir).table
    film_stats = (
        table("film")
        .groupBy("studio_id", "genre_id")
        .agg(
            F.count("*").alias("films"),
            F.count_if(F.col("release_year") >= recent_since).alias("recent_films"),
            truncated_mean("cost").alias("avg_cost"),
        )
    )
    return (
        cross_join_axes(
            table("studio").select("studio_id"), table("genre").select("genre_id")
        )
        .join(film_stats, ["studio_id", "genre_id"], "left")
        .withColumns({name: coalesce_zero(name) for name in ("films", "recent_films")})
        .withColumn("over_quota", F.col("recent_films") > quota)
    )


def approx_cost_quantiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate cost percentiles per genre, as a guide to choosing cost limits.

    Each estimate is an actual cost in its genre, with a relative rank error of at most
    ``1 / accuracy``. Mergeable sketches avoid sorting a genre or collecting it in one partition.
    """
    costs = (
        Warehouse(spark, data_dir, warehouse_dir).table("film").dropna(subset="cost")
    )
    cost_as_double = F.col("cost").cast("double")
    estimates = (
        costs.groupBy("genre_id")
        .agg(
            F.count("*").alias("films"),
            F.percentile_approx(
                cost_as_double, [p / 100 for p in percents], accuracy
            ).alias("estimate"),
        )
        .withColumn("pct", F.lit(list(percents)))
        .select("genre_id", "films", F.inline(F.arrays_zip("pct", "estimate")))
        .withColumn("genre", F.struct("genre_id"))
    )
    # The sketch uses doubles, so look up exact values for costs large enough to lose precision.
    large_costs = (
        costs.filter(
            (F.col("cost") >= EXACT_IN_DOUBLE) | (F.col("cost") <= -EXACT_IN_DOUBLE)
        )
        .groupBy(F.struct("genre_id").alias("genre"), cost_as_double.alias("estimate"))
        .agg(F.min("cost").alias("exact"))
    )
    cost = F.coalesce("exact", F.col("estimate").try_cast("long"))
    return estimates.join(large_costs, ["genre", "estimate"], "left").select(
        "genre_id", "pct", "films", cost.alias("cost")
    )
