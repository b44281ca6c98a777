"""Co-star network analysis. Two actors are connected if both are cast in the same stored film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.graph import connected_components, shortest_hop_counts
from matinee.operators.joins import skew_join
from matinee.operators.overlap import find_overlapping_pairs
from matinee.plans.actors.search import NAMED_ACTOR
from matinee.plans.actors.workload import get_valid_roles
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse


def _get_cast_memberships(warehouse: Warehouse, *extra_cols: Column) -> DataFrame:
    roles = get_valid_roles(
        *(warehouse.table(name) for name in ("actor", "film_cast", "film"))
    )
    return roles.select(
        F.col("actor_id").alias("member"), F.col("film_id").alias("group"), *extra_cols
    )


def _as_actor_pairs(pairs: DataFrame, measure: Column) -> DataFrame:
    return pairs.select(
        F.col("a").alias("actor_a"),
        F.col("b").alias("actor_b"),
        F.col("shared").alias("shared_films"),
        measure,
    )


def costar_pairs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_films: int = 2,
) -> DataFrame:
    """Find all pairs of actors who share at least ``min_films`` films, with those films' cost."""
    weight = coalesce_zero("cost").alias("weight")
    memberships = _get_cast_memberships(
        Warehouse(spark, data_dir, warehouse_dir), weight
    )
    pairs = find_overlapping_pairs(memberships, lambda _: F.lit(min_films))
    return _as_actor_pairs(pairs, F.col("weight").alias("shared_cost"))


def actors_with_similar_films(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_similarity: float = 0.5,
    min_films: int = 3,
) -> DataFrame:
    """Find all pairs of actors whose film sets have a similarity of at least ``min_similarity``.

    ``similarity`` is the Jaccard index of the two sets. Actors with fewer than ``min_films``
    films are excluded. The search is exact: no qualifying pair is missed.
    """

    def min_overlap(film_count: Column) -> Column:
        # Subtract an epsilon so floating-point error cannot raise the threshold by one film.
        min_shared = F.greatest(F.ceil(film_count * min_similarity - 1e-6), F.lit(1))
        return F.when(film_count < min_films, min_films).otherwise(min_shared)

    pairs = find_overlapping_pairs(
        _get_cast_memberships(Warehouse(spark, data_dir, warehouse_dir)), min_overlap
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    similar_pairs = pairs.filter(similarity >= min_similarity)
    return _as_actor_pairs(similar_pairs, similarity.alias("similarity"))


def actor_circles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group actors into circles, the connected components of the co-star graph.

    ``circle_id`` is the component's lowest actor id. An isolated actor forms a circle of size 1.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    labels = connected_components(materialize(_get_cast_memberships(warehouse)))
    labels = materialize(labels.withColumnRenamed("member", "actor_id"))
    circles = labels.groupBy("component").agg(
        F.min("actor_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    connected_actors = skew_join(labels, circles, "component", "inner")
    return (
        warehouse.table("actor")
        .join(connected_actors, "actor_id", "left")
        .select(
            "actor_id",
            F.coalesce("circle_id", "actor_id").alias("circle_id"),
            F.coalesce("circle_size", F.lit(1)).alias("circle_size"),
        )
    )


def actor_separation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    actor_name: str = NAMED_ACTOR,
) -> DataFrame:
    """Compute each actor's degrees of separation from ``actor_name``; null if unreachable."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    actor = warehouse.table("actor")
    sources = actor.filter(F.col("actor_name") == actor_name).withColumnRenamed(
        "actor_id", "member"
    )
    hops = shortest_hop_counts(
        sources, _get_cast_memberships(warehouse)
    ).withColumnRenamed("member", "actor_id")
    return actor.select("actor_id").join(hops, "actor_id", "left")
