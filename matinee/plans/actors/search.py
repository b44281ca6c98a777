"""Similar-actor search and the two metrics it is built on.

A matching actor passes four filters: shared genres with the target actor, a low studio count, a
low average cost of other films, and a high screening count for the actor's own cheapest films.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, integer_divide, to_decimal38
from matinee.functions.text import BINARY_COLLATION, collated
from matinee.operators.changes import union_all
from matinee.operators.groups import (
    aggregate_by_key,
    min_per_key_with_ties,
    plan_partitioning,
)
from matinee.operators.joins import (
    ADAPTIVE_SHUFFLE,
    ShuffleSpec,
    skew_join,
    flag_matches,
    semi_join,
    with_size_stats,
)
from matinee.plans.actors.workload import get_valid_roles
from matinee.plans.films.popularity import count_screenings, count_screenings_for_batch
from matinee.session import estimate_hash_tasks
from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.warehouse import Warehouse

NAMED_ACTOR = "Velmora Quindrax"

STAGE_VIEWS = (
    "actors_sharing_genre",
    "actors_with_few_studios",
    "actors_with_cheap_other_films",
    "actors_with_screened_cheapest_films",
)


class SearchLimits(NamedTuple):
    """Exclusive bounds: upper for studios and average cost of other films, lower for screenings."""

    studios: int
    cost: int
    screenings: int


SEARCH_LIMITS = (SearchLimits(2, 58_000, 1), SearchLimits(1, 68_000, 3))


def _get_roles_with_films(
    film_cast: DataFrame, film: DataFrame, by_film: ShuffleSpec = ADAPTIVE_SHUFFLE
) -> DataFrame:
    """Return each role with its row count (``copies``) and film columns, null for unknown films."""
    row_count = F.count("*").alias("copies")
    role_counts = aggregate_by_key(
        film_cast.dropna(), ["actor_id", "film_id"], row_count, spread=by_film
    )
    return skew_join(role_counts, film, "film_id", spread=by_film)


def _with_other_film_means(
    film_roles: DataFrame,
    film: DataFrame,
    *extra_aggs: Column,
    by_actor: ShuffleSpec = ADAPTIVE_SHUFFLE,
) -> DataFrame:
    """Compute ``roles``, ``weighted_avg``, ``exclusive_avg`` and ``extra_aggs`` per actor.

    Joining every role to every other film would be quadratic, so the averages are derived by
    subtracting each actor's totals from the catalogue totals.
    """
    copies_with_cost = F.when(F.col("cost").isNotNull(), F.col("copies"))
    actor_totals = aggregate_by_key(
        film_roles,
        "actor_id",
        F.sum("copies").alias("roles"),
        coalesce_zero(F.sum(to_decimal38("cost") * F.col("copies"))).alias(
            "role_total"
        ),
        coalesce_zero(F.sum(copies_with_cost)).alias("role_costs"),
        coalesce_zero(F.sum(to_decimal38("cost"))).alias("film_total"),
        F.count("cost").alias("film_costs"),
        *extra_aggs,
        spread=by_actor,
    )
    catalogue_totals = F.struct(
        F.sum(to_decimal38("cost")).alias("total"),
        to_decimal38(F.count("cost")).alias("costs"),
    )
    total_cost = F.col("catalogue.total")
    cost_count = F.col("catalogue.costs")
    role_count = F.col("roles")
    return actor_totals.withColumn(
        "catalogue", film.agg(catalogue_totals).scalar()
    ).withColumns(
        {
            "weighted_avg": integer_divide(
                role_count * total_cost - F.col("role_total"),
                role_count * cost_count - F.col("role_costs"),
            ),
            "exclusive_avg": integer_divide(
                total_cost - F.col("film_total"), cost_count - F.col("film_costs")
            ),
        }
    )


def _get_actor_genres(
    actors: DataFrame, film_cast: DataFrame, film: DataFrame
) -> DataFrame:
    actor_roles = semi_join(film_cast, with_size_stats(actors), "actor_id", unique=True)
    actor_films = semi_join(film, with_size_stats(actor_roles), "film_id")
    return materialize(actor_films.select("genre_id").dropna().distinct())


def _estimate_search_tasks(warehouse: Warehouse) -> int:
    max_row_count = max(map(warehouse.row_count, ("actor", "film_cast", "film")))
    return estimate_hash_tasks(warehouse.spark, max_row_count)


def build_actor_profiles(
    warehouse: Warehouse,
    actor_name: str,
    studio_limit: int,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Return the actors who share a genre with the target actor, with their search metrics.

    Counting studios is cheap and excludes the actors with the most roles, so the remaining metrics
    are computed only below ``studio_limit`` and are null otherwise. Join and aggregation
    parallelism scales with row count, since Spark would coalesce millions of id-only rows into a
    single partition.
    """
    actor, film_cast, film = map(warehouse.table, ("actor", "film_cast", "film"))
    num_tasks = _estimate_search_tasks(warehouse)
    non_null_cast = film_cast.dropna()
    by_film, by_actor = (
        plan_partitioning(non_null_cast, key, num_tasks)
        for key in ("film_id", "actor_id")
    )
    prepare_join_side = partial(ShuffleSpec(num_tasks).join_side, on="actor_id")

    target_actors = actor.filter(collated("actor_name", collation) == actor_name)
    target_genres = _get_actor_genres(target_actors, film_cast, film)
    flagged_films = flag_matches(film, target_genres, "genre_id", "wanted", unique=True)
    genre_matches = aggregate_by_key(
        skew_join(non_null_cast, flagged_films, "film_id", "inner", spread=by_film),
        "actor_id",
        F.bool_or("wanted").alias("shares_genre"),
        F.countDistinct("studio_id").alias("studios"),
        spread=by_actor,
    ).filter("shares_genre")
    actor_ids = prepare_join_side(actor.select("actor_id"))
    candidates = by_actor.written(
        prepare_join_side(genre_matches).join(actor_ids, "actor_id", "left_semi")
    )

    eligible_actors = candidates.filter(F.col("studios") < studio_limit)
    roles = semi_join(
        non_null_cast, eligible_actors, "actor_id", unique=True, spread=by_actor
    )
    film_details = flagged_films.select("film_id", "cost", "genre_id", "wanted")
    film_roles = by_film.written(_get_roles_with_films(roles, film_details, by_film))
    by_eligible_actor = plan_partitioning(film_roles, "actor_id", num_tasks)
    shared_genre_count = F.countDistinct(
        F.when(F.col("wanted"), F.col("genre_id"))
    ).alias("shared_genres")
    actor_metrics = _with_other_film_means(
        film_roles, film, shared_genre_count, by_actor=by_eligible_actor
    )
    cheapest_films = min_per_key_with_ties(
        film_roles, "actor_id", "cost", spread=by_eligible_actor
    )
    screening_counts = count_screenings_for_batch(
        warehouse.table("screening"), film_roles
    )
    cheapest_film_screenings = aggregate_by_key(
        skew_join(cheapest_films, screening_counts, "film_id", spread=by_film),
        "actor_id",
        coalesce_zero(F.sum("screenings")).alias("cheapest_screenings"),
        spread=by_eligible_actor,
    )
    return (
        prepare_join_side(candidates)
        .join(prepare_join_side(actor_metrics), "actor_id", "left")
        .join(prepare_join_side(cheapest_film_screenings), "actor_id", "left")
        .withColumn("wanted_genres", target_genres.agg(F.count("*")).scalar())
    )


def _build_search_predicates(limits: SearchLimits, strict: bool) -> list[Column]:
    studio_limit, cost_limit, screening_threshold = limits
    genre_predicate = F.col("shares_genre")
    if strict:
        genre_predicate &= F.col("shared_genres") == F.col("wanted_genres")
    return [
        genre_predicate,
        F.col("studios") < studio_limit,
        F.col("exclusive_avg" if strict else "weighted_avg") < cost_limit,
        F.col("cheapest_screenings") > screening_threshold,
    ]


def _matches(
    warehouse: Warehouse,
    actor_name: str,
    limit_sets: Sequence[SearchLimits],
    collation: str,
    strict: bool,
) -> DataFrame:
    max_studio_limit = max(studio_limit for studio_limit, _, _ in limit_sets)
    profiles = build_actor_profiles(warehouse, actor_name, max_studio_limit, collation)
    matched_param_sets = (
        F.when(reduce(and_, _build_search_predicates(limits, strict)), param_set)
        for param_set, limits in enumerate(limit_sets, start=1)
    )
    return profiles.select(
        F.explode(F.array(*matched_param_sets)).alias("param_set"), "actor_id"
    ).dropna()


def similar_actors(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    actor_name: str = NAMED_ACTOR,
    limits: Sequence[SearchLimits] = SEARCH_LIMITS,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Find actors similar to ``actor_name`` for each set of limits, numbered in ``param_set``.

    One shared genre is enough, and the average cost of other films is weighted by role. Names are
    compared using ``collation``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _matches(warehouse, actor_name, limits, collation, strict=False)


def similar_actors_all_genres(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    actor_name: str = NAMED_ACTOR,
    limits: Sequence[SearchLimits] = SEARCH_LIMITS,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Find similar actors who have appeared in all of the target actor's genres.

    The average cost covers only the films they did not appear in.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _matches(warehouse, actor_name, limits, collation, strict=True)


@contextmanager
def search_stages(
    warehouse: Warehouse, actor_name: str, limits: SearchLimits
) -> Iterator[None]:
    """Register each filter stage's output as a temp view (``STAGE_VIEWS``), dropped on exit."""
    spark = warehouse.spark
    with scratch_scope(spark), ExitStack() as cleanup:
        profiles = build_actor_profiles(warehouse, actor_name, limits.studios)
        candidates = ShuffleSpec(_estimate_search_tasks(warehouse)).written(profiles)
        for view, predicate in zip(
            STAGE_VIEWS, _build_search_predicates(limits, strict=False)
        ):
            candidates = candidates.filter(predicate)
            candidates.createTempView(view)
            cleanup.callback(spark.catalog.dropTempView, view)
        yield


def similar_actors_funnel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    actor_name: str = NAMED_ACTOR,
    limits: SearchLimits = SEARCH_LIMITS[0],
) -> DataFrame:
    """Count the actors remaining after each of the four search filters."""
    with search_stages(Warehouse(spark, data_dir, warehouse_dir), actor_name, limits):
        stage_counts = union_all(
            spark.table(view).agg(
                F.lit(stage_no).alias("stage_no"), F.count("*").alias("actors")
            )
            for stage_no, view in enumerate(STAGE_VIEWS, start=1)
        ).toArrow()
    return spark.createDataFrame(stage_counts).withColumn(
        "any_left", F.col("actors") > 0
    )


def actor_other_films_cost(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the weighted and exclusive average cost of other films for each actor.

    ``weighted_avg`` pairs each cast row with every film except its own, so it includes the actor's
    other films. ``exclusive_avg`` covers only the films the actor did not appear in.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    avg_costs = _with_other_film_means(
        _get_roles_with_films(read_table("film_cast"), read_table("film")),
        read_table("film"),
    )
    return avg_costs.join(read_table("actor"), "actor_id", "left_semi").select(
        "actor_id", "roles", "weighted_avg", "exclusive_avg"
    )


def cheapest_films_per_actor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each actor's cheapest films, including ties, with their screening counts."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    screening_counts = count_screenings(read_table("screening"))
    role_costs = get_valid_roles(
        read_table("actor"),
        read_table("film_cast"),
        read_table("film").select("film_id", "cost"),
    )
    film_details = (
        read_table("film")
        .select("film_id", "title")
        .join(screening_counts, "film_id", "left")
    )
    return skew_join(
        min_per_key_with_ties(role_costs, "actor_id", "cost"),
        film_details,
        "film_id",
        "inner",
    ).select(
        "actor_id",
        "film_id",
        "title",
        "cost",
        coalesce_zero("screenings").alias("screenings"),
    )
