"""Validate batches of screening requests against each cinema's daily limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import first_match, is_true
from matinee.operators.changes import DELETE, INSERT, UPDATE, filter_by_operation
from matinee.operators.groups import count_distinct_per_key, last_per_key, top_k_per_key
from matinee.operators.joins import skew_join, flag_matches, semi_join
from matinee.plans.audit.cost_log import log_ratings
from matinee.plans.audit.readers import RATING_CONSUMER
from matinee.plans.films.popularity import (
    rated,
    count_screenings,
    count_screenings_for_batch,
)
from matinee.plans.requests import filter_unprocessed
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

# Minimum and maximum number of screenings per cinema per day.
MIN_PER_DAY = 1
MAX_PER_DAY = 10

CINEMA_DAY_KEY = ["cinema_id", "screening_date"]

DELETE_JOURNAL = "screening_delete_outcome"
UPDATE_JOURNAL = "screening_update_outcome"
GUARDED_DELETE = "guarded_delete"


def count_daily_screenings(screening: DataFrame) -> DataFrame:
    """Count distinct screenings per cinema and date as ``day_count``."""
    dated = screening.dropna(subset="screening_date")
    return dated.groupBy(*CINEMA_DAY_KEY).agg(
        F.countDistinct("screening_id").alias("day_count")
    )


def count_daily_screenings_for_batch(
    screening: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return daily screening counts covering at least the cinema days in ``batch``."""
    return count_distinct_per_key(
        screening, batch, CINEMA_DAY_KEY, "screening_id", "day_count"
    )


def evaluate_deletes(
    requests: DataFrame, screening: DataFrame, min_per_day: int
) -> DataFrame:
    """Evaluate deletes in ``seq`` order and return each ``outcome`` with the stored ``film_id``.

    Deletes only lower a day's count, so only the last ones can violate the minimum. That is at
    most ``min_per_day`` screenings per day, which a top-k finds without a full sort.
    """
    first_requests = requests.groupBy("screening_id").agg(
        F.min("seq").alias("first_seq")
    )
    candidates = materialize(
        skew_join(screening, first_requests, "screening_id", "inner").distinct()
    )
    dated = candidates.dropna(subset="screening_date")
    delete_counts = dated.groupBy(*CINEMA_DAY_KEY).agg(F.count("*").alias("wanted"))
    latest_deletes = top_k_per_key(
        dated, CINEMA_DAY_KEY, [F.desc("first_seq")], min_per_day
    )
    protected = (
        latest_deletes.join(delete_counts, CINEMA_DAY_KEY)
        .join(count_daily_screenings_for_batch(screening, dated), CINEMA_DAY_KEY)
        .filter(F.col("day_count") - F.col("wanted") + F.col("place") <= min_per_day)
    )
    outcome = first_match(
        {
            "no_date": F.col("first_seq").isNotNull()
            & F.col("screening_date").isNull(),
            "last_of_day": F.col("protected"),
            "deleted": F.col("seq") == F.col("first_seq"),
        },
        "not_found",
    )
    flagged = flag_matches(
        candidates, protected, "screening_id", "protected", unique=True
    )
    return skew_join(requests.distinct(), flagged, "screening_id").select(
        "seq", "screening_id", outcome.alias("outcome"), "film_id"
    )


def get_pending_placements(warehouse: Warehouse) -> DataFrame:
    """Return the unprocessed requests to add or move a screening."""
    feed = filter_by_operation(warehouse.table("screening_change"), INSERT, UPDATE)
    return filter_unprocessed(
        feed.drop("changed_at", "op"), warehouse, UPDATE_JOURNAL, "seq"
    )


def evaluate_placements(
    requests: DataFrame, screening: DataFrame, max_per_day: int
) -> DataFrame:
    """Add ``request_kind``, ``day_count`` and ``accepted`` to requests to add or move screenings.

    All requests are validated against the stored schedule. Screenings new to a day fill its free
    slots in ``seq`` order, and slots freed within the batch are not reused.
    """
    slot_key = ["screening_id", *CINEMA_DAY_KEY]
    existing = semi_join(
        screening.select(*slot_key), requests, CINEMA_DAY_KEY
    ).distinct()
    flagged = flag_matches(requests.distinct(), existing, slot_key, "there")
    request_kind = first_match(
        {"undated": F.col("screening_date").isNull(), "same_day": F.col("there")},
        "arrival",
    )
    classified = materialize(
        skew_join(flagged, count_daily_screenings(existing), CINEMA_DAY_KEY).select(
            *requests.columns,
            request_kind.alias("request_kind"),
            coalesce_zero("day_count").alias("day_count"),
        )
    )
    is_arrival = F.col("request_kind") == "arrival"
    admitted = (
        top_k_per_key(
            classified.filter(is_arrival), CINEMA_DAY_KEY, ["seq"], max_per_day
        )
        .filter(F.col("day_count") + F.col("place") <= max_per_day)
        .select("seq", F.lit(True).alias("admitted"))
    )
    within_limit = F.col("screening_date").isNull() | (F.col("day_count") < max_per_day)
    is_accepted = F.when(is_arrival, is_true("admitted")).otherwise(within_limit)
    return classified.join(admitted, "seq", "left").select(
        *classified.columns, is_accepted.alias("accepted")
    )


def _process_deletes(warehouse: Warehouse, release: Release, min_per_day: int) -> None:
    """Evaluate pending delete requests, record their outcomes and apply the accepted ones."""
    requests = filter_by_operation(warehouse.table("screening_change"), DELETE).select(
        "seq", "screening_id"
    )
    requests = filter_unprocessed(requests, warehouse, DELETE_JOURNAL, "seq")
    outcomes = evaluate_deletes(requests, warehouse.table("screening"), min_per_day)
    release.append(DELETE_JOURNAL, outcomes)
    outcomes = release.added(DELETE_JOURNAL)
    is_deleted = F.col("outcome") == "deleted"
    release.append("refused_screening_delete", outcomes.filter(~is_deleted))
    release.delete(
        "screening", outcomes.filter(is_deleted).select("screening_id", "seq")
    )


def guard_screening_delete(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_per_day: int = MIN_PER_DAY,
) -> DataFrame:
    """Delete the requested screenings unless a cinema would drop below its daily minimum.

    Each request's outcome is deleted, last_of_day, no_date (the screening has no date to check)
    or not_found (unknown, or deleted by an earlier request).
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=GUARDED_DELETE) as release:
        _process_deletes(warehouse, release, min_per_day)
    return warehouse.table(DELETE_JOURNAL).select("seq", "screening_id", "outcome")


def guard_screening_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_per_day: int = MAX_PER_DAY,
) -> DataFrame:
    """Add or move screenings, rejecting requests that target a full cinema day.

    Even an update to a screening already on that day is rejected. If several requests for a
    screening are accepted, the latest is stored.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    requests = get_pending_placements(warehouse)
    screening = warehouse.table("screening")
    with warehouse.release(cause="guarded_update") as release:
        release.append(
            UPDATE_JOURNAL, evaluate_placements(requests, screening, max_per_day)
        )
        outcomes = release.added(UPDATE_JOURNAL)
        release.append("refused_screening_update", outcomes.filter(~F.col("accepted")))
        latest_accepted = last_per_key(
            outcomes.filter("accepted"), "screening_id", "seq"
        )
        release.upsert("screening", materialize(latest_accepted), ["screening_id"])
    return warehouse.table(UPDATE_JOURNAL).select(
        "seq", "screening_id", "request_kind", "day_count", "accepted"
    )


def guarded_delete_rerate_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_per_day: int = MIN_PER_DAY,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Validate and apply screening deletes, re-rate the affected films and log the updates.

    Every film with a deleted screening is updated and logged once, even if its tier is unchanged,
    with timestamp ``run_at`` (default: now). This includes deletes applied by
    ``guard_screening_delete``. The screenings, films and log are published in one release.
    Returns the re-rated films.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=GUARDED_DELETE, time=run_at) as release:
        _process_deletes(warehouse, release, min_per_day)
        if (
            images := release.take_images("screening", RATING_CONSUMER, GUARDED_DELETE)
        ) is not None:
            removed_counts = count_screenings(images).withColumnRenamed(
                "screenings", "removed"
            )
            film = warehouse.near("film", images, "film_id")
            before = film.withColumn("old_popularity", F.col("popularity"))
            remaining_counts = count_screenings_for_batch(
                release.table("screening"), images
            )
            rerated_films = rated(
                before.join(removed_counts, "film_id"), remaining_counts
            )
            log_entries = log_ratings(release, rerated_films, ["film_id"])
            release.upsert("film", log_entries, ["film_id"])
            release.append("rerating", log_entries)
    return warehouse.table("rerating")
