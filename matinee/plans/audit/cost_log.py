"""The cost audit log, with one sequentially numbered row per film update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import timestamp_ntz_literal
from matinee.functions.rules import first_match
from matinee.operators.changes import DELETE, UPDATE, filter_by_operation, update_where
from matinee.operators.joins import skew_join, with_size_stats, prefilter_by_keys
from matinee.operators.numbering import number_rows
from matinee.plans.audit.readers import AUDIT_CONSUMER
from matinee.plans.requests import consume_requests, filter_unprocessed
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

REPORT_COLUMNS = [
    "log_id",
    "seq",
    "film_id",
    "title",
    "changed_at",
    "action",
    "old_cost",
    "new_cost",
]


def build_log_entries(
    release: Release,
    updates: DataFrame,
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Assign each update an ``action`` and a ``log_id`` that continues the stored log's sequence.

    The maximum id is recorded at write time, so the log is not scanned. Missing ``changed_at`` and
    ``cause`` columns default to the release's values. Anything other than a known decrease is
    classified as cost_increase, including unchanged and null costs.
    """
    action = first_match(
        {"cost_decrease": F.col("old_cost") > F.col("new_cost")}, "cost_increase"
    )
    max_log_id = release.warehouse.highest_id("log_id", "cost_log")
    default_cols = {
        "changed_at": timestamp_ntz_literal(release.time),
        "cause": F.lit(release.cause),
    }
    default_cols = {
        name: value
        for name, value in default_cols.items()
        if name not in updates.columns
    }
    numbered_updates = number_rows(
        updates, order_by, "log_id", after=max_log_id, at_most=max_rows
    )
    return numbered_updates.withColumns(
        {**default_cols, "action": action, "release": F.lit(release.version)}
    )


def log_ratings(
    release: Release, films: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Log each newly rated film row as an update with unchanged cost, and return the entries."""
    cost_cols = dict.fromkeys(("old_cost", "new_cost"), F.col("cost"))
    entries = build_log_entries(release, films.withColumns(cost_cols), order_by)
    # The log's seq column is reserved for film change feed sequence numbers.
    release.append("cost_log", entries.drop("seq"))
    release.skip_images("film", AUDIT_CONSUMER)
    return entries


def get_unlogged_entries(release: Release, feed: DataFrame) -> DataFrame:
    """Build log entries, in ``seq`` order, for the feed updates that are not yet logged."""
    updates = filter_by_operation(feed, UPDATE).select(
        "seq",
        "film_id",
        F.col("old_title").alias("title"),
        "changed_at",
        "old_cost",
        F.col("cost").alias("new_cost"),
        F.lit(UPDATE).alias("cause"),
    )
    unlogged_updates = filter_unprocessed(
        updates, release.warehouse, "cost_log", "seq"
    ).distinct()
    return build_log_entries(release, unlogged_updates, ["seq"])


def log_updates(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append a batch of film updates to the log, each exactly once."""
    with warehouse.release() as release:
        release.append("cost_log", get_unlogged_entries(release, feed))


def log_feed_changes(warehouse: Warehouse, release: Release, feed: DataFrame) -> None:
    """Append the feed's updates to the log and apply each delete to the log exactly once.

    A delete sets ``film_id`` to null in that film's earlier rows and its rows with a null ``seq``.
    """

    def nullify_orphaned_film_ids(log: DataFrame, deletes: DataFrame) -> DataFrame:
        latest_deletes = deletes.groupBy("film_id").agg(
            F.max("seq").alias("deleted_by")
        )
        is_orphaned = F.coalesce(
            F.col("seq") < F.col("deleted_by"), F.isnotnull("deleted_by")
        )
        flagged_entries = skew_join(
            log, with_size_stats(latest_deletes), "film_id"
        ).withColumn("orphaned", is_orphaned)
        return update_where(
            flagged_entries, F.col("orphaned"), {"film_id": F.lit(None)}
        )

    deletes = filter_by_operation(feed, DELETE).select("seq", "film_id")
    new_deletes = consume_requests(
        deletes, warehouse, release, "logged_film_delete", "seq"
    )
    if "cost_log" in warehouse.stored and release.added_count("logged_film_delete"):
        log = prefilter_by_keys(warehouse.table("cost_log"), new_deletes, "film_id")
        orphaned_entries = nullify_orphaned_film_ids(log, new_deletes).filter(
            "orphaned"
        )
        release.upsert("cost_log", materialize(orphaned_entries), ["log_id"])
    release.append(
        "cost_log",
        nullify_orphaned_film_ids(get_unlogged_entries(release, feed), deletes),
    )
    release.skip_images("film", AUDIT_CONSUMER)


def audit_cost_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    changed_only: bool = False,
) -> DataFrame:
    """Append the film change feed's updates to the cost log and return the log.

    All updates are logged by default. With ``changed_only``, only cost changes are logged.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    feed = warehouse.table("film_change")
    if changed_only:
        feed = feed.filter(~F.col("cost").eqNullSafe(F.col("old_cost")))
    log_updates(warehouse, feed)
    return warehouse.table("cost_log").select(*REPORT_COLUMNS)


def delete_films_set_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the feed's film deletes, keeping the films' log rows with a null ``film_id``.

    Deletes do not cascade to cast or screenings, and each is processed once. Returns the log.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    feed = warehouse.table("film_change")
    deletes = filter_by_operation(feed, DELETE).select("seq", "film_id")
    with warehouse.release(cause="logged_delete") as release:
        deletes = consume_requests(
            deletes, warehouse, release, "served_film_delete", "seq"
        )
        release.delete("film", deletes.select("film_id").distinct())
        log_feed_changes(warehouse, release, feed)
    return warehouse.table("cost_log").select(*REPORT_COLUMNS)
