"""Reports on screening activity by film, studio and date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, truncated_mean
from matinee.functions.dates import date_literal, resolve_date, month_start
from matinee.operators.joins import skew_join
from matinee.plans.screenings.maintenance import read_screenings_between
from matinee.sources.extracts import BUSINESS_DATE
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

# Sentinel out_value for dates on which at least one film in the catalogue is not screened.
NOT_ALL_SCREENED = -1

# HyperLogLog sketches have 2^14 buckets: a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14

DATE_COLUMN = "screening_date"


def _count_screenings_by_film_day(screening: DataFrame) -> DataFrame:
    """Count distinct ``screenings``, returning one row per film and date."""
    with_film = screening.dropna(subset="film_id")
    return with_film.groupBy("film_id", DATE_COLUMN).agg(
        F.countDistinct("screening_id").alias("screenings")
    )


def _find_least_screened(daily_counts: DataFrame, film: DataFrame) -> DataFrame:
    """Return each date's least screened catalogue films, with ``avg_cost`` and ``out_value``."""
    film_days = materialize(
        daily_counts.dropna(subset=DATE_COLUMN).join(
            film.select("film_id", "cost"), "film_id"
        )
    )
    daily_stats = (
        film_days.groupBy(DATE_COLUMN, "screenings")
        .agg(F.count("*").alias("films"), truncated_mean("cost").alias("avg_cost"))
        .groupBy(DATE_COLUMN)
        .agg(
            F.min("screenings").alias("screenings"),
            F.min_by("avg_cost", "screenings").alias("avg_cost"),
            F.sum("films").alias("films"),
        )
    )
    all_films_screened = F.col("films") == film.agg(F.count("*")).scalar()
    out_value = F.when(all_films_screened, F.col("avg_cost")).otherwise(
        NOT_ALL_SCREENED
    )
    least_screened = skew_join(
        film_days,
        daily_stats.withColumn("out_value", out_value),
        [DATE_COLUMN, "screenings"],
        "inner",
    )
    return least_screened.join(film.select("film_id", "title"), "film_id").select(
        DATE_COLUMN, "film_id", "title", "screenings", "avg_cost", "out_value"
    )


def least_screened_films(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: dt.date | None = None,
) -> DataFrame:
    """List the films shown on each date, or on ``day``, that have the fewest all-time screenings.

    ``avg_cost`` is their mean cost. ``out_value`` equals ``avg_cost`` if the whole catalogue was
    screened that day, and is -1 otherwise.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    all_time_count = F.sum("screenings").over(Window.partitionBy("film_id"))
    film_days = _count_screenings_by_film_day(read_table("screening")).withColumn(
        "screenings", all_time_count
    )
    if day:
        film_days = film_days.filter(F.col(DATE_COLUMN) == date_literal(day))
    return _find_least_screened(film_days, read_table("film"))


def least_screened_films_on_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: dt.date | None = None,
) -> DataFrame:
    """List, for every date or one ``day``, the films with the fewest screenings on that date.

    See ``least_screened_films`` for ``avg_cost`` and ``out_value``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    screening = (
        read_screenings_between(warehouse, day, day)
        if day
        else warehouse.table("screening")
    )
    return _find_least_screened(
        _count_screenings_by_film_day(screening), warehouse.table("film")
    )


def studio_daily_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the films screened per studio and date, and flag full coverage of its catalogue."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    catalogue = read_table("film").select("film_id", "studio_id").dropna()
    studio_film_counts = catalogue.groupBy("studio_id").agg(F.count("*").alias("films"))
    return (
        _get_distinct_film_days(read_table("screening"))
        .join(catalogue, "film_id")
        .groupBy("studio_id", DATE_COLUMN)
        .agg(F.count("*").alias("films_shown"))
        .join(studio_film_counts, "studio_id")
        .select("studio_id", DATE_COLUMN, "films", "films_shown")
        .withColumn("covers_all", F.col("films_shown") == F.col("films"))
    )


def film_run_lengths(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: dt.date | None = BUSINESS_DATE,
) -> DataFrame:
    """Return each film's first and last screening dates, run length and days since last shown."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    runs = (
        _get_distinct_film_days(read_table("screening"))
        .groupBy("film_id")
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            F.count("*").alias("days_shown"),
        )
    )
    return (
        read_table("film")
        .join(runs, "film_id", "left")
        .select(
            "film_id",
            "first_date",
            "last_date",
            F.datediff("last_date", "first_date").alias("run_days"),
            F.datediff(date_literal(resolve_date(today)), "last_date").alias(
                "idle_days"
            ),
            coalesce_zero("days_shown").alias("days_shown"),
        )
    )


def approx_monthly_distinct_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct films, cinemas and actors in each month's screenings.

    Each film's cast is pre-aggregated into one HyperLogLog sketch before it is joined to the
    film's months, so large casts do not cause join fan-out.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    dated = (
        read_table("screening")
        .dropna(subset=DATE_COLUMN)
        .withColumn("month_start", month_start(DATE_COLUMN))
    )
    cast_sketches = (
        read_table("film_cast")
        .dropna()
        .groupBy("film_id")
        .agg(F.hll_sketch_agg("actor_id", SKETCH_BITS).alias("cast"))
    )
    actor_counts = (
        dated.select("month_start", "film_id")
        .distinct()
        .join(cast_sketches, "film_id")
        .groupBy("month_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("cast")).alias("actors"))
    )
    monthly_counts = dated.groupBy("month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("film_id", SKETCH_BITS)).alias("films"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cinema_id", SKETCH_BITS)).alias(
            "cinemas"
        ),
    )
    return monthly_counts.join(actor_counts, "month_start", "left").withColumn(
        "actors", coalesce_zero("actors")
    )


def _get_distinct_film_days(screening: DataFrame) -> DataFrame:
    return screening.select("film_id", DATE_COLUMN).dropna().distinct()
