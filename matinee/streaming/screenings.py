"""Streaming jobs for the screening change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.changes import DELETE, INSERT, filter_by_operation
from matinee.operators.counters import bounded_counts
from matinee.operators.joins import skew_join, semi_join, prefilter_by_keys
from matinee.plans.audit.readers import RATING_CONSUMER
from matinee.plans.films.popularity import (
    update_counts_incrementally,
    counts_are_current,
    refresh_screening_counts,
    write_changed_tiers,
    read_stored_ratings,
)
from matinee.plans.requests import filter_unprocessed
from matinee.plans.screenings.guards import (
    CINEMA_DAY_KEY,
    MAX_PER_DAY,
    MIN_PER_DAY,
    count_daily_screenings,
)
from matinee.plans.screenings.maintenance import consume_screening_changes
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse
from matinee.streaming.feeds import run_stream, run_ordered_stream, read_feed

DECISION_TABLE = "capacity_decision"
STREAMED_CHANGE = "streamed_change"


def stream_popularity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update film popularity tiers as screening changes arrive, in any order.

    All films are rated once. After that, each batch only updates the counts of films that
    gain or lose a screening. A late change never overwrites a newer one.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_stream(
        read_feed(spark, data_dir, "screening_change", files_per_batch),
        warehouse,
        "popularity",
        adjust_tiers,
        poll_seconds,
        journal="screening_version",
    )
    if not counts_are_current(warehouse, "film", "screening"):
        with warehouse.release(cause=STREAMED_CHANGE) as release:
            write_changed_tiers(
                release, warehouse.table("film"), refresh_screening_counts(release)
            )
    return read_stored_ratings(warehouse).select("film_id", "screenings", "popularity")


def adjust_tiers(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply a batch of screening changes to the screenings, their counts and the films' tiers.

    The full film table is scanned only on the first run and after another job has written to it.
    """
    with warehouse.release(cause=STREAMED_CHANGE) as release:
        release.apply(
            "screening",
            consume_screening_changes(warehouse, release, feed),
            "screening_id",
        )
        release.skip_images("screening", RATING_CONSUMER)
        if not counts_are_current(warehouse, "film"):
            write_changed_tiers(
                release, warehouse.table("film"), refresh_screening_counts(release)
            )
        elif (counts_df := update_counts_incrementally(release)) is not None:
            film_df = warehouse.near("film", counts_df, "film_id")
            write_changed_tiers(
                release,
                semi_join(film_df, counts_df, "film_id", unique=True),
                counts_df,
            )


def stream_daily_capacity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_per_day: int = MIN_PER_DAY,
    max_per_day: int = MAX_PER_DAY,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Accept or reject incoming screening inserts and deletes to enforce daily capacity limits.

    Counts per cinema and day start from the stored screenings. Available requests are processed in
    ``seq`` order; one that arrives after a later one was processed is handled on arrival and
    recorded in late_row. If the date is null, inserts are always accepted and deletes rejected.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    handler = partial(decide_requests, min_per_day=min_per_day, max_per_day=max_per_day)
    feed = read_feed(spark, data_dir, "screening_change")
    requests = filter_by_operation(feed, INSERT, DELETE).select(
        "seq", "op", *CINEMA_DAY_KEY
    )
    run_ordered_stream(
        requests,
        warehouse,
        "daily_capacity",
        handler,
        journal=DECISION_TABLE,
        key="seq",
        files_per_batch=files_per_batch,
        poll_seconds=poll_seconds,
        prepare=_initialize_day_capacity,
    )
    return warehouse.table(DECISION_TABLE)


def _initialize_day_capacity(warehouse: Warehouse) -> None:
    if "day_capacity" not in warehouse.stored:
        with warehouse.release() as release:
            release.load(
                "day_capacity", count_daily_screenings(warehouse.table("screening"))
            )


def decide_requests(
    warehouse: Warehouse, requests: DataFrame, *, min_per_day: int, max_per_day: int
) -> None:
    """Append the decisions for a batch of requests and upsert the resulting daily counts."""
    is_insert = F.col("op") == INSERT
    has_null_date = F.isnull("screening_date")
    with warehouse.release() as release:
        capacity_df = warehouse.near("day_capacity", requests, "cinema_id")
        requests = filter_unprocessed(
            requests, warehouse, DECISION_TABLE, "seq"
        ).distinct()
        initial_counts_df = prefilter_by_keys(capacity_df, requests, CINEMA_DAY_KEY)
        deltas_df = materialize(
            skew_join(requests, initial_counts_df, CINEMA_DAY_KEY).select(
                *requests.columns,
                F.when(is_insert, 1).otherwise(-1).alias("step"),
                coalesce_zero("day_count").alias("opening"),
            )
        )
        decisions_df = bounded_counts(
            deltas_df.filter(~has_null_date), CINEMA_DAY_KEY, min_per_day, max_per_day
        )
        decisions_df = decisions_df.withColumn(
            "op", F.when(F.col("step") > 0, INSERT).otherwise(DELETE)
        )
        null_date_df = deltas_df.filter(has_null_date).withColumns(
            {"accepted": is_insert, "count_after": F.lit(0)}
        )
        release.append(
            DECISION_TABLE, decisions_df.unionByName(null_date_df.drop("opening"))
        )
        final_counts_df = (
            release.added(DECISION_TABLE)
            .filter(~has_null_date)
            .groupBy(*CINEMA_DAY_KEY)
            .agg(F.max_by("count_after", "seq").alias("day_count"))
        )
        release.upsert("day_capacity", materialize(final_counts_df), CINEMA_DAY_KEY)
