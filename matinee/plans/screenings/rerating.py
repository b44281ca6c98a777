"""End-to-end screening change pipeline: enforce limits, re-rate films and write the cost log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.changes import image_gain, row_images
from matinee.operators.joins import skew_join
from matinee.operators.running import with_running_aggregates
from matinee.plans.audit.cost_log import log_ratings
from matinee.plans.audit.readers import RATING_CONSUMER
from matinee.plans.films.popularity import popularity_tier, count_screenings_for_batch
from matinee.plans.screenings.guards import MAX_PER_DAY, MIN_PER_DAY
from matinee.plans.screenings.replay import GUARDED_CHANGE, process_changes
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

RERATING_TABLE = "change_rerating"
ORDER_COLUMNS = ["release", "seq"]


def guarded_changes_rerate_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_per_day: int = MIN_PER_DAY,
    max_per_day: int = MAX_PER_DAY,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Replay screening changes under both daily limits, re-rating and logging films after each.

    Each applied change re-rates the screening's previous and new film (once if they are the
    same). Every rating is logged, even if the tier is unchanged, with timestamp ``run_at``
    (default: now). This includes changes applied by ``replay_screening_changes``. The screenings,
    films and log are published in one release, and no change is applied or rated twice. Returns
    every rating with the film's ``screenings`` count immediately after the change.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=GUARDED_CHANGE, time=run_at) as release:
        process_changes(warehouse, release, min_per_day, max_per_day)
        if (
            images := release.take_images("screening", RATING_CONSUMER, GUARDED_CHANGE)
        ) is not None:
            deltas = images.groupBy(*ORDER_COLUMNS, "film_id").agg(
                F.sum(image_gain()).alias("gain")
            )
            deltas = materialize(deltas.dropna(subset="film_id"))
            film = warehouse.near("film", deltas, "film_id")
            film_counts = materialize(
                _compute_opening_closing_counts(
                    deltas, film, release.table("screening")
                )
            )
            log_entries = log_ratings(
                release,
                _build_rating_events(deltas, film_counts),
                [*ORDER_COLUMNS, "film_id"],
            )
            release.append(RERATING_TABLE, log_entries)
            before = film_counts.select(film.columns)
            after = film_counts.filter("is_first").withColumn(
                "popularity", popularity_tier("closing")
            )
            release.merge(
                "film", after.select("film_id"), after, images=row_images(before, after)
            )
    return warehouse.table(RERATING_TABLE)


def _compute_opening_closing_counts(
    deltas: DataFrame, film: DataFrame, screening: DataFrame
) -> DataFrame:
    """Return the films in ``deltas`` with their ``opening`` and ``closing`` screening counts.

    ``screening`` must already reflect all deltas. If a film has duplicate rows, only one is
    flagged ``is_first``.
    """
    net_deltas = deltas.groupBy("film_id").agg(F.sum("gain").alias("net"))
    counts = net_deltas.join(
        count_screenings_for_batch(screening, deltas), "film_id", "left"
    )
    row_number = F.row_number().over(Window.partitionBy("film_id").orderBy("film_id"))
    return film.join(counts, "film_id").select(
        *film.columns,
        (coalesce_zero("screenings") - F.col("net")).alias("opening"),
        coalesce_zero("screenings").alias("closing"),
        (row_number == 1).alias("is_first"),
    )


def _build_rating_events(deltas: DataFrame, film_counts: DataFrame) -> DataFrame:
    """Build a rating event for each delta of a known film, with only the columns the log needs."""
    running_totals = with_running_aggregates(
        deltas,
        "film_id",
        ORDER_COLUMNS,
        sums={"gained": F.col("gain"), "rated": F.lit(1)},
    )
    running_totals = running_totals.withColumn("rated", F.col("rated") > 0)
    previous_tier = F.when(F.col("rated"), popularity_tier("before")).otherwise(
        F.col("popularity")
    )
    return (
        skew_join(running_totals, film_counts, "film_id", "inner")
        .withColumn("before", F.col("opening") + F.col("gained"))
        .withColumn("screenings", F.col("before") + F.col("gain"))
        .withColumns({"old_popularity": previous_tier, "popularity": popularity_tier()})
        .select(
            *ORDER_COLUMNS,
            "film_id",
            "title",
            "cost",
            "screenings",
            "old_popularity",
            "popularity",
        )
    )
