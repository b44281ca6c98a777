"""Jobs that sync the stored film table with its change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.functions.rules import first_match, is_true
from matinee.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    filter_by_operation,
    delete_where,
    diff_snapshots,
    net_changes,
    row_images,
)
from matinee.operators.groups import last_per_key
from matinee.operators.joins import (
    skew_join,
    flag_matches,
    semi_join,
    prefilter_by_keys,
    anti_join,
)
from matinee.operators.running import with_running_aggregates, estimate_slice_count
from matinee.plans.requests import filter_unprocessed
from matinee.sources.schemas import POPULARITY_CONSTRAINT, UNRATED, declared_schema
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

# Film columns included in a change record. The feed does not carry popularity.
CHANGED_COLUMNS = ["title", "cost", "release_year", "studio_id", "genre_id"]

FILM_FEED = "film_feed"


def get_pending_film_changes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the latest change for each film, excluding changes that were already applied."""
    changes = feed.select("seq", "op", "film_id", *CHANGED_COLUMNS)
    return net_changes(
        changes, "film_id", warehouse.near("film_version", changes, "film_id")
    )


def consume_film_changes(
    warehouse: Warehouse, release: Release, feed: DataFrame
) -> DataFrame:
    """Return the pending changes as full film rows and mark them as applied in this release.

    A film keeps its popularity unless it is new or the feed contains a delete for it.
    """
    existing = warehouse.near("film", feed, "film_id").select("film_id", "popularity")
    existing = prefilter_by_keys(existing, feed, "film_id")
    ratings = anti_join(
        existing, filter_by_operation(feed, DELETE), "film_id"
    ).withColumn("kept", F.lit(True))
    changes = materialize(
        get_pending_film_changes(warehouse, feed)
        .join(ratings, "film_id", "left")
        .withColumn(
            "popularity", F.when(F.col("kept"), F.col("popularity")).otherwise(UNRATED)
        )
    )
    release.upsert(
        "film_version", changes.withColumnRenamed("seq", "last_seq"), ["film_id"]
    )
    return changes


def merge_films(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge a batch of changes into the film table and publish it. Batches may be out of order."""
    with warehouse.release(cause=FILM_FEED) as release:
        release.apply("film", consume_film_changes(warehouse, release, feed), "film_id")


def apply_changes_in_order(release: Release, feed: DataFrame) -> None:
    """Apply the feed as sequential statements and publish row images for each effective change.

    An insert applies only if the film does not exist; an update or delete only if it does. As in
    a merge, a change is skipped if a later change to the same film was already applied.
    """
    changes = filter_by_operation(feed).select("seq", "op", "film_id", *CHANGED_COLUMNS)

    def read_prefiltered(table_name: str) -> DataFrame:
        return prefilter_by_keys(
            release.near(table_name, changes, "film_id"), changes, "film_id"
        )

    films = read_prefiltered("film").select(
        "film_id", F.struct(*CHANGED_COLUMNS, "popularity").alias("first")
    )
    pending = skew_join(
        skew_join(changes.distinct(), read_prefiltered("film_version"), "film_id"),
        films,
        "film_id",
    )
    pending = materialize(delete_where(pending, F.col("seq") <= F.col("last_seq")))
    versions = pending.groupBy("film_id").agg(F.max("seq").alias("last_seq"))
    release.upsert("film_version", versions, ["film_id"])

    effective_changes = materialize(_get_effective_changes(pending))
    before, after = (
        effective_changes.dropna(subset=side).select("seq", "film_id", f"{side}.*")
        for side in ("old", "new")
    )
    latest_changes = last_per_key(
        effective_changes.drop("old"), "film_id", "seq"
    ).select("seq", "op", "film_id", "new.*")
    release.apply(
        "film", materialize(latest_changes), "film_id", images=row_images(before, after)
    )


def _get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that take effect, with their ``old`` and ``new`` row images.

    ``first`` holds the film's initial row. A film always exists after an insert and never after a
    delete, even if that change was a no-op, so no change depends on whether another took effect.
    """
    op = F.col("op")
    num_slices = estimate_slice_count(changes, "film_id", "seq")
    with_prior_state = with_running_aggregates(
        changes,
        "film_id",
        "seq",
        lasts={"was_inserted": F.when(op != UPDATE, op == INSERT)},
        maxima={"was_deleted": op == DELETE},
        slices=num_slices,
    )
    film_exists = F.coalesce("was_inserted", F.isnotnull("first"))
    is_original_row = F.isnotnull("first") & ~is_true("was_deleted")
    popularity = (
        F.when(is_original_row, F.col("first.popularity"))
        .otherwise(UNRATED)
        .alias("popularity")
    )
    effective = with_prior_state.filter(film_exists != (op == INSERT)).withColumn(
        "new", F.when(op != DELETE, F.struct(*CHANGED_COLUMNS, popularity))
    )
    with_prior_row = with_running_aggregates(
        effective, "film_id", "seq", lasts={"left": F.col("new")}, slices=num_slices
    )
    old_row = F.when(op != INSERT, F.coalesce("left", "first"))
    return with_prior_row.select("seq", "op", "film_id", old_row.alias("old"), "new")


def merge_film_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the film feed into the film table and return the merged table.

    The change with the highest ``seq`` is applied for each film. Updates are treated as upserts.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    merge_films(warehouse, warehouse.table("film_change"))
    return warehouse.table("film")


def film_snapshot_diff(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview a merge by returning the old and new values of each film it would change."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    changes = get_pending_film_changes(warehouse, warehouse.table("film_change"))
    # Compare only films with a pending change, since the others cannot differ.
    old_snapshot = semi_join(
        warehouse.table("film").drop("popularity"), changes, "film_id", unique=True
    )
    new_snapshot = changes.filter(F.col("op") != DELETE).select(*old_snapshot.columns)
    value_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in CHANGED_COLUMNS
        for side in ("old", "new")
    )
    return diff_snapshots(old_snapshot, new_snapshot, "film_id").select(
        "film_id", "op", *value_columns
    )


def append_films(warehouse: Warehouse, inserts: DataFrame) -> None:
    """Append valid new films and quarantine rejected rows in refused_film_insert.

    Each row must have a ``seq``. A missing popularity column gets the default value. A row is
    rejected if its popularity is out of range or its id duplicates a stored film or an earlier row.
    """
    if "popularity" not in inserts.columns:
        inserts = inserts.withColumn("popularity", F.lit(UNRATED))
    inserts = filter_unprocessed(inserts, warehouse, "film_insert", "seq").distinct()
    out_of_range = ~F.coalesce(F.expr(POPULARITY_CONSTRAINT), F.lit(True))
    first_inserts = (
        inserts.filter(~out_of_range)
        .groupBy("film_id")
        .agg(F.min("seq").alias("first_seq"))
    )
    flagged_ids = flag_matches(
        first_inserts, warehouse.table("film"), "film_id", "stored", unique=True
    )
    reason = first_match(
        {
            "popularity_out_of_range": out_of_range,
            "id_taken": F.col("stored") | (F.col("seq") > F.col("first_seq")),
        }
    )
    with warehouse.release(cause=FILM_FEED) as release:
        validated = skew_join(inserts, flagged_ids, "film_id").select(
            *inserts.columns, reason.alias("reason")
        )
        validated = materialize(validated)
        release.append("film", validated.filter(F.col("reason").isNull()))
        release.append("refused_film_insert", validated.dropna(subset="reason"))
        release.append("film_insert", validated.select("seq", "film_id", "reason"))


def insert_new_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the feed's inserts as unrated films, rejecting duplicate ids.

    Returns all films, with ``insert_seq`` set for those added this way.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    inserts = filter_by_operation(warehouse.table("film_change"), INSERT)
    append_films(warehouse, inserts.select("seq", "film_id", *CHANGED_COLUMNS))
    accepted = warehouse.table("film_insert").filter(F.col("reason").isNull())
    insert_seqs = accepted.groupBy("film_id").agg(F.max("seq").alias("insert_seq"))
    return warehouse.table("film").join(insert_seqs, "film_id", "left")


def add_popularity_column(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate the film table from its initial schema by adding popularity, backfilled with 0.

    If no film table is stored yet, the extract is first loaded with the initial schema. This is a
    no-op if the column exists. Later appends use the same default and must be between 0 and 5.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if "film" not in warehouse.stored:
        initial_schema = StructType(
            [f for f in declared_schema("film") if f.name != "popularity"]
        )
        with warehouse.release() as release:
            release.load("film", warehouse.table("film"), schema=initial_schema)
    films = warehouse.table("film")
    if "popularity" not in films.columns:
        with warehouse.release() as release:
            release.load("film", films.withColumn("popularity", F.lit(UNRATED)))
    return warehouse.table("film")
