"""Rating and audit logging triggered by every film or screening write, from any job.

=======================  =======================================================================
a film is inserted       the film is rated and the rating is logged
a film is updated        the update is logged, even if it is a no-op
a film is deleted        ``film_id`` is set to null in its earlier log rows
a screening is written   its old and new films are rated once per release; ratings are logged
=======================  =======================================================================

Writes are tracked through their row images, so none is processed twice. A write is skipped if the
job that made it has already done the rating and logging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import resolve_timestamp
from matinee.functions.rules import is_true
from matinee.operators.changes import DELETE, INSERT, UPDATE, pair_row_images, union_all
from matinee.operators.joins import skew_join, prefilter_by_keys
from matinee.plans.audit.cost_log import build_log_entries
from matinee.plans.audit.readers import AUDIT_CONSUMER, RATING_CONSUMER
from matinee.plans.films.maintenance import FILM_FEED, apply_changes_in_order
from matinee.plans.films.popularity import (
    rated,
    count_screenings,
    count_screenings_for_batch,
)
from matinee.plans.films.raises import (
    RAISE,
    RAISE_PERCENT,
    raise_costs,
    build_raise_step_name,
)
from matinee.plans.requests import filter_unprocessed
from matinee.plans.screenings.maintenance import PURGE, PURGE_BEFORE, purge
from matinee.sources.scratch import materialize, materialize_with_metrics
from matinee.sources.warehouse import Release, Warehouse

RATING = "rating"
UNFINISHED_RAISE_MESSAGE = "a followed raise awaits its purge"
REPORT_COLUMNS = ["log_id", "cause", "film_id", "old_cost", "new_cost", "popularity"]


def audit_all_film_writes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    cast_limit: int = 3,
    percent: int = RAISE_PERCENT,
    purge_before: dt.date = PURGE_BEFORE,
    catch_up_only: bool = False,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Keep the cost log and popularity tiers in sync with the film feed, a cost raise and a purge.

    First process the writes that other jobs left unrated or unlogged, and stop there if
    ``catch_up_only`` is set. Then apply the feed in order, raise the cost of films with more than
    ``cast_limit`` actors, and purge old screenings. Each step is published together with its
    ratings and log rows, timestamped with ``run_at`` (default: now).

    The raise applies once per ``run_at``, or once per calendar day if none is given. Resuming an
    interrupted run never reapplies it, even on a later day. Returns the log with each row's
    ``cause`` and the film's tier immediately after that change.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_timestamp = resolve_timestamp(run_at)
    with warehouse.release(cause="catch_up", time=run_timestamp) as release:
        process_pending_writes(release)
    if not catch_up_only:
        with warehouse.release(cause=FILM_FEED, time=run_timestamp) as release:
            apply_changes_in_order(release, warehouse.table("film_change"))
            process_pending_writes(release)
        raise_step = build_raise_step_name(
            "followed raise", [cast_limit], percent, run_at or run_timestamp.date()
        )
        is_resumed = (
            run_at is None and UNFINISHED_RAISE_MESSAGE in warehouse.finished_steps
        )
        if raise_step not in warehouse.finished_steps and not is_resumed:
            with warehouse.release(
                raise_step, cause=RAISE, time=run_timestamp
            ) as release:
                raise_costs(release, [cast_limit], percent)
                process_pending_writes(release)
                release.finished_steps.append(UNFINISHED_RAISE_MESSAGE)
        with warehouse.release(raise_step, cause=PURGE, time=run_timestamp) as release:
            purge(release, purge_before)
            process_pending_writes(release)
            previous_steps = warehouse.finished_steps
            release.finished_steps = [
                step
                for step in previous_steps
                if step not in (raise_step, UNFINISHED_RAISE_MESSAGE)
            ]
    return warehouse.table("cost_log").select(*REPORT_COLUMNS)


def process_pending_writes(release: Release, *causes: str) -> None:
    """Update ratings and the log for all unprocessed writes, including those in this release.

    If ``causes`` are given, only writes with those causes are processed. Ratings use the current
    screenings. No window function is needed: a film's first rating and last delete are enough to
    process all of its events, however many there are.
    """
    event_dfs = []
    if (images := release.take_images("film", AUDIT_CONSUMER, *causes)) is not None:
        event_dfs.append(_build_film_events(release.warehouse, images))
    if (
        images := release.take_images("screening", RATING_CONSUMER, *causes)
    ) is not None:
        event_dfs.append(_build_screening_events(release, images))
    if not event_dfs:
        return
    needs_rating = F.col("op").isin(INSERT, RATING)
    is_delete = F.col("op") == DELETE
    position = F.col("place")
    events, event_count, has_ratings, has_deletes = materialize_with_metrics(
        union_all(event_dfs),
        F.count("*"),
        F.bool_or(needs_rating),
        F.bool_or(is_delete),
    )
    film_states = (
        events.filter(needs_rating | is_delete)
        .groupBy("film_id")
        .agg(
            F.min(F.when(needs_rating, position)).alias("rated_at"),
            F.max(F.when(is_delete, position)).alias("gone_at"),
        )
    )
    screening = release.table("screening")
    if has_ratings:
        screening_counts = count_screenings_for_batch(
            screening, events.filter(needs_rating)
        )
    else:
        screening_counts = count_screenings(screening.limit(0))
    film_states = materialize(
        rated(film_states, screening_counts).withColumnRenamed("popularity", "tier")
    )

    tier = F.when(position >= F.col("rated_at"), F.col("tier")).otherwise(
        F.col("popularity")
    )
    updates = skew_join(events.filter(~is_delete), film_states, "film_id").withColumns(
        {
            "popularity": tier,
            "orphaned": is_true(position < F.col("gone_at")),
            "seq": position["seq"],
        }
    )
    if has_deletes and "cost_log" in release.warehouse.stored:
        _nullify_deleted_film_ids(release, film_states.dropna(subset="gone_at"))
    if has_ratings:
        tiers = film_states.dropna(subset="rated_at").selectExpr(
            "film_id", "tier AS popularity"
        )
        stored_films = release.near("film", tiers, "film_id").drop("popularity")
        release.upsert(
            "film", skew_join(stored_films, tiers, "film_id", "inner"), ["film_id"]
        )
        release.skip_images("film", AUDIT_CONSUMER)
    entries = build_log_entries(
        release,
        updates.drop(*film_states.columns[1:]),
        ["place", "film_id"],
        event_count,
    )
    film_id_or_null = F.when(~F.col("orphaned"), F.col("film_id"))
    release.append("cost_log", entries.withColumn("film_id", film_id_or_null))


def _build_film_events(warehouse: Warehouse, images: DataFrame) -> DataFrame:
    """Build one event per film write, excluding updates already logged directly from the feed."""
    writes = pair_row_images(images, ["release", "write_no", "cause", "seq", "film_id"])
    if "cost_log" in warehouse.stored:
        is_feed_update = (F.col("op") == UPDATE) & F.isnotnull("seq")
        unlogged_updates = filter_unprocessed(
            writes.filter(is_feed_update), warehouse, "cost_log", "seq"
        )
        writes = writes.filter(~is_feed_update).unionByName(unlogged_updates)
    return writes.selectExpr(
        "struct(false AS is_late, release, write_no, seq) AS place",
        "film_id",
        "op",
        f"if(cause = '{FILM_FEED}', op, cause) AS cause",
        "coalesce(old, new).title AS title",
        "coalesce(old, new).cost AS old_cost",
        "new.cost AS new_cost",
        "new.popularity AS popularity",
    )


def _build_screening_events(release: Release, images: DataFrame) -> DataFrame:
    """Build one rating event per release and affected film that still exists.

    These events use the film's current state, so they sort last.
    """
    affected_films = images.select("release", "cause", "film_id").distinct()
    return skew_join(
        affected_films, release.near("film", images, "film_id"), "film_id", "inner"
    ).selectExpr(
        "struct(true AS is_late, release, 0 AS write_no, bigint(NULL) AS seq) AS place",
        "film_id",
        f"'{RATING}' AS op",
        "cause",
        "title",
        "cost AS old_cost",
        "cost AS new_cost",
        "popularity",
    )


def _nullify_deleted_film_ids(release: Release, deleted: DataFrame) -> None:
    log = prefilter_by_keys(release.warehouse.table("cost_log"), deleted, "film_id")
    precedes_delete = F.expr("coalesce(seq < gone_at.seq, release <= gone_at.release)")
    orphaned_entries = skew_join(
        log, deleted.select("film_id", "gone_at"), "film_id", "inner"
    ).filter(precedes_delete)
    release.upsert(
        "cost_log", materialize(orphaned_entries.drop("film_id", "gone_at")), ["log_id"]
    )
