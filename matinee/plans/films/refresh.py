"""Catalog refresh: merge both change feeds and update ratings and the audit log in one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.changes import apply_changes
from matinee.plans.audit.cost_log import log_feed_changes
from matinee.plans.audit.readers import RATING_CONSUMER
from matinee.plans.films.maintenance import consume_film_changes
from matinee.plans.films.popularity import (
    refresh_screening_counts,
    find_stale_films,
    read_stored_ratings,
)
from matinee.plans.screenings.maintenance import (
    write_screening_changes,
    consume_screening_changes,
)
from matinee.sources.schemas import UNRATED
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse


def refresh_film_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically merge both change feeds, rate every film and append to the cost log.

    Changes that were already applied or logged are skipped, so the job is safe to rerun after an
    interruption or when the feed grows. A rerun writes only changed partitions and incrementally
    updates the counts from screenings written by any job since. Returns each film with its
    screening count, its tier and the number of log rows that still reference it.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    read_table = warehouse.table
    with warehouse.release(cause="refresh") as release:
        changes = consume_screening_changes(
            warehouse, release, read_table("screening_change")
        )
        write_screening_changes(warehouse, release, changes)
        log_feed_changes(warehouse, release, read_table("film_change"))
        _merge_changed_films(
            release, consume_film_changes(warehouse, release, read_table("film_change"))
        )
        release.skip_images("screening", RATING_CONSUMER)

    log_counts = (
        read_table("cost_log").groupBy("film_id").agg(F.count("*").alias("log_rows"))
    )
    return (
        read_stored_ratings(warehouse)
        .join(log_counts, "film_id", "left")
        .withColumn("log_rows", coalesce_zero("log_rows"))
        .select("film_id", "title", "cost", "screenings", "popularity", "log_rows")
    )


def _merge_changed_films(release: Release, changes: DataFrame) -> None:
    """Merge the films changed by the feed, along with any others whose tier is stale."""
    # No screening count maps to UNRATED, so every changed film is detected as stale and written.
    unrated_changes = changes.withColumn("popularity", F.lit(UNRATED))
    film = apply_changes(release.table("film"), unrated_changes, "film_id")
    upserts = materialize(find_stale_films(film, refresh_screening_counts(release)))
    merge_keys = upserts.select("film_id").union(changes.select("film_id")).distinct()
    release.merge("film", materialize(merge_keys), upserts)
