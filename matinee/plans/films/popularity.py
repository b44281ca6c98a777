"""Film popularity tiers, derived from screening counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import tier
from matinee.operators.changes import (
    DELETE,
    INSERT,
    filter_by_operation,
    image_gain,
    update_from,
)
from matinee.operators.constraints import enforce_constraint
from matinee.operators.groups import count_distinct_per_key, first_per_key
from matinee.operators.joins import (
    flag_matches,
    semi_join,
    prefilter_by_keys,
    anti_join,
)
from matinee.plans.audit.readers import COUNT_CONSUMER, RATING_CONSUMER
from matinee.plans.requests import consume_requests
from matinee.sources.schemas import POPULARITY_CONSTRAINT
from matinee.sources.scratch import materialize, materialize_with_count
from matinee.sources.warehouse import Release, Warehouse

# Minimum screening counts for tiers 2, 3, 4 and 5.
TIER_STARTS = (3, 4, 6, 7)

SCREENING_COUNT_TABLE = "screening_count"


def popularity_tier(count_column: str = "screenings") -> Column:
    """Map a screening count to a popularity tier from 1 to 5."""
    return tier(F.col(count_column), TIER_STARTS)


def count_screenings(screening: DataFrame) -> DataFrame:
    """Count distinct ``screenings`` per ``film_id``, including those without a date."""
    valid_screenings = screening.dropna(subset="film_id")
    return valid_screenings.groupBy("film_id").agg(
        F.countDistinct("screening_id").alias("screenings")
    )


def count_screenings_for_batch(screening: DataFrame, batch: DataFrame) -> DataFrame:
    """Count distinct screenings for the films in ``batch``. The result may include other films."""
    return count_distinct_per_key(
        screening, batch, "film_id", "screening_id", "screenings"
    )


def rated(films: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the films with their ``screenings`` count (0 if none) and popularity tier."""
    with_counts = films.join(counts, "film_id", "left").withColumn(
        "screenings", coalesce_zero("screenings")
    )
    with_tiers = with_counts.withColumn("popularity", popularity_tier())
    return enforce_constraint(
        with_tiers,
        F.expr(POPULARITY_CONSTRAINT),
        f"A rating breaks {POPULARITY_CONSTRAINT}",
    )


def rerate_affected_films(
    film: DataFrame, affected: DataFrame, screening: DataFrame
) -> DataFrame:
    """Return only the films in ``affected``, with tiers recomputed from ``screening``."""
    return rated(
        semi_join(film, affected, "film_id"),
        count_screenings_for_batch(screening, affected),
    )


def find_stale_films(films: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the films whose stored tier is out of date, with the recomputed tier."""
    with_tiers = rated(films.withColumn("old_tier", F.col("popularity")), counts)
    return with_tiers.filter(~F.col("popularity").eqNullSafe(F.col("old_tier"))).select(
        *films.columns
    )


def write_changed_tiers(release: Release, films: DataFrame, counts: DataFrame) -> None:
    """Recompute tiers from ``counts`` and upsert the films whose tier changed."""
    stale_films, stale_count = materialize_with_count(find_stale_films(films, counts))
    if stale_count:
        release.upsert("film", stale_films, ["film_id"], not_empty=True)


def rebuild_screening_counts(release: Release) -> DataFrame:
    """Rebuild screening_count from all screenings and return it."""
    release.replace(SCREENING_COUNT_TABLE, count_screenings(release.table("screening")))
    release.take_images("screening", COUNT_CONSUMER)
    return release.table(SCREENING_COUNT_TABLE)


def counts_are_current(warehouse: Warehouse, *tables: str) -> bool:
    """Return whether screening_count is published and none of ``tables`` has changed since."""
    latest_change = max(warehouse.changed_in.get(name, 0) for name in tables)
    return (
        SCREENING_COUNT_TABLE in warehouse.stored
        and warehouse.changed_in[SCREENING_COUNT_TABLE] >= latest_change
    )


def update_counts_incrementally(release: Release) -> DataFrame | None:
    """Update screening_count from the screening row images written since its last refresh.

    Returns the new count for each affected film, or None if there are no new images.
    """
    images = release.take_images("screening", COUNT_CONSUMER)
    if images is None:
        return None
    distinct_images = images.dropna(subset="film_id").distinct()
    deltas = distinct_images.groupBy("film_id").agg(F.sum(image_gain()).alias("net"))
    old_counts = prefilter_by_keys(
        release.near(SCREENING_COUNT_TABLE, images, "film_id"), images, "film_id"
    )
    new_count = (coalesce_zero("screenings") + F.col("net")).alias("screenings")
    counts = materialize(
        deltas.join(old_counts, "film_id", "left").select("film_id", new_count)
    )
    release.upsert(SCREENING_COUNT_TABLE, counts, ["film_id"])
    return counts


def refresh_screening_counts(release: Release) -> DataFrame:
    """Refresh screening_count and return the full table. Runs after the first are incremental."""
    if SCREENING_COUNT_TABLE not in release.warehouse.stored:
        return rebuild_screening_counts(release)
    update_counts_incrementally(release)
    return release.table(SCREENING_COUNT_TABLE)


def read_stored_ratings(warehouse: Warehouse) -> DataFrame:
    """Return the published films with the ``screenings`` count used for their last rating."""
    films = warehouse.table("film").join(
        warehouse.table(SCREENING_COUNT_TABLE), "film_id", "left"
    )
    return films.withColumn("screenings", coalesce_zero("screenings"))


def rate_popularity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rate every film by its screening count and publish the film table.

    Tier 1 is 0-2 screenings, tier 2 is 3, tier 3 is 4-5, tier 4 is 6, and tier 5 is 7 or more.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause="rating") as release:
        write_changed_tiers(
            release, warehouse.table("film"), rebuild_screening_counts(release)
        )
    return read_stored_ratings(warehouse).select("film_id", "screenings", "popularity")


def popularity_on_insert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply screening inserts and recompute tiers for the affected films only.

    Only the first insert for each new id is applied. Each insert is processed once, so a rerun
    does not restore a deleted screening.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    inserts = filter_by_operation(warehouse.table("screening_change"), INSERT).drop(
        "op", "changed_at"
    )
    with warehouse.release(cause="screening_insert") as release:
        inserts = consume_requests(
            inserts, warehouse, release, "served_screening_insert", "seq"
        )
        first_inserts = first_per_key(inserts, "screening_id", "seq")
        existing = warehouse.near("screening", inserts, "screening_id")
        conflicts = semi_join(existing, first_inserts, "screening_id", unique=True)
        new_screenings = materialize(
            anti_join(first_inserts, conflicts, "screening_id")
        )
        release.append("screening", new_screenings)
        release.skip_images("screening", RATING_CONSUMER)
        _refresh_tiers(
            release,
            new_screenings,
            warehouse.table("screening").unionByName(new_screenings.drop("seq")),
        )
    return _build_refresh_report(warehouse)


def popularity_on_delete(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply screening deletes and recompute tiers for the affected films only.

    The film id comes from the stored screening row. A film with no screenings left drops to
    tier 1. Each delete is processed once, even across reruns.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    deletes = filter_by_operation(warehouse.table("screening_change"), DELETE).select(
        "seq", "screening_id"
    )
    with warehouse.release(cause="screening_delete") as release:
        deletes = consume_requests(
            deletes, warehouse, release, "served_screening_delete", "seq"
        )
        release.delete("screening", deletes.select("screening_id").distinct())
        remaining = release.table("screening")
        _refresh_tiers(
            release,
            release.take_images("screening", RATING_CONSUMER, release.cause),
            remaining,
        )
    return _build_refresh_report(warehouse)


def _refresh_tiers(
    release: Release, changes: DataFrame | None, screening: DataFrame
) -> None:
    """Recompute tiers for films affected by screening ``changes``, writing only their partitions."""
    if changes is None:
        release.forget("rerated_film")
        return
    film = release.near("film", changes, "film_id")
    release.replace(
        "rerated_film",
        rerate_affected_films(film.select("film_id"), changes, screening),
    )
    tiers = release.table("rerated_film")
    if release.added_count("rerated_film"):
        updated_films = update_from(
            semi_join(film, tiers, "film_id", unique=True), tiers, "film_id"
        )
        release.merge("film", tiers.select("film_id"), updated_films, not_empty=True)


def _build_refresh_report(warehouse: Warehouse) -> DataFrame:
    film = warehouse.table("film")
    rerated_films = warehouse.table("rerated_film")
    return flag_matches(film, rerated_films, "film_id", "touched", unique=True).select(
        "film_id", "touched", "popularity"
    )
