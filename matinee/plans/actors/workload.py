"""Actor workload metrics and availability for additional films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.groups import top
from matinee.operators.joins import skew_join
from matinee.operators.numbering import number_rows
from matinee.plans.films.limits import (
    ACTOR_FILM_LIMIT,
    ACTOR_LOAD_LIMIT,
    SUGGESTION_COUNT,
)
from matinee.session import shuffle_partitions
from matinee.sources.warehouse import Warehouse

# Spark pads part file numbers to five digits; beyond that, names no longer sort numerically.
MAX_ORDERED_FILES = 100_000


def roles(film_cast: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of ``actor_id`` and ``film_id``."""
    return film_cast.dropna().distinct()


def get_valid_roles(
    actor: DataFrame, film_cast: DataFrame, film: DataFrame
) -> DataFrame:
    """Return the roles whose actor and film both exist, with the columns of ``film``."""
    film_roles = skew_join(roles(film_cast), film, "film_id", "inner")
    return skew_join(film_roles, actor.select("actor_id"), "actor_id", "left_semi")


def aggregate_actor_budgets(
    film_cast: DataFrame, film: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute distinct ``films``, ``total_cost`` and ``extra_aggs`` per actor in ``film_cast``.

    A film missing from ``film`` is counted but adds no cost.
    """
    return (
        skew_join(roles(film_cast), film, "film_id")
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("films"),
            *extra_aggs,
            coalesce_zero(F.sum("cost")).alias("total_cost"),
        )
    )


def _is_below_limits(film_limit: int, cost_limit: int) -> Column:
    return (F.col("films") < film_limit) & (F.col("total_cost") < cost_limit)


def _join_actor_totals(actor: DataFrame, totals: DataFrame) -> DataFrame:
    zero_filled_cols = {
        name: coalesce_zero(name) for name in totals.columns if name != "actor_id"
    }
    return actor.join(totals, "actor_id", "left").withColumns(zero_filled_cols)


def _youngest_first_order() -> list[Column]:
    return [F.col("birth_date").isNull(), -F.unix_date("birth_date"), F.col("actor_id")]


def get_youngest_available_actors(
    actor: DataFrame,
    film_cast: DataFrame,
    film: DataFrame,
    count: int = SUGGESTION_COUNT,
    film_limit: int = ACTOR_FILM_LIMIT,
    cost_limit: int = ACTOR_LOAD_LIMIT,
) -> DataFrame:
    """Return the ``count`` youngest actors below both limits, with their rank in ``place``."""
    workloads = _join_actor_totals(actor, aggregate_actor_budgets(film_cast, film))
    return top(
        workloads.filter(_is_below_limits(film_limit, cost_limit)),
        _youngest_first_order(),
        count,
    )


def actor_workload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    film_limit: int = ACTOR_FILM_LIMIT,
    cost_limit: int = ACTOR_LOAD_LIMIT,
) -> DataFrame:
    """Return each actor's film, studio and genre counts, total cost and casting eligibility."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    totals = aggregate_actor_budgets(
        read_table("film_cast"),
        read_table("film"),
        F.countDistinct("studio_id").alias("studios"),
        F.countDistinct("genre_id").alias("genres"),
    )
    workloads = _join_actor_totals(read_table("actor").select("actor_id"), totals)
    return workloads.withColumn("eligible", _is_below_limits(film_limit, cost_limit))


def suggest_young_actors(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = SUGGESTION_COUNT,
    film_limit: int = ACTOR_FILM_LIMIT,
    cost_limit: int = ACTOR_LOAD_LIMIT,
) -> DataFrame:
    """Suggest the youngest actors who are eligible for another film."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    return get_youngest_available_actors(
        read_table("actor"),
        read_table("film_cast"),
        read_table("film"),
        count,
        film_limit,
        cost_limit,
    )


def actors_youngest_first(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all actors to globally sorted files, youngest first and null birth dates last."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    actor = warehouse.table("actor")
    with warehouse.release() as release:
        ranked_actors = number_rows(actor, _youngest_first_order(), "place").select(
            "place", *actor.columns
        )
        if shuffle_partitions(spark) > MAX_ORDERED_FILES:
            partitioned_actors = ranked_actors.repartitionByRange(
                MAX_ORDERED_FILES, "place"
            )
        else:
            partitioned_actors = ranked_actors.repartitionByRange("place")
        release.replace(
            "actor_by_age", partitioned_actors.sortWithinPartitions("place")
        )
    return warehouse.table("actor_by_age")
