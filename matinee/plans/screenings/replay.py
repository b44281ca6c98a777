"""Replay screening changes in strict order, enforcing the daily minimum and maximum.

A change's outcome depends on earlier outcomes, but only among cinema days that a screening could
move between. Each such connected component of days is a ``lane``, and lanes are evaluated in
parallel. A lane with too many changes for one task is split into blocks, which are evaluated
speculatively in parallel, each from an estimate of its starting state. The estimates are then
corrected using the results of earlier blocks. Blocks up to and including the first whose results
change are final and are not evaluated again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import is_true
from matinee.operators.changes import DELETE, filter_by_operation, row_images, union_all
from matinee.operators.folds import walk_groups
from matinee.operators.graph import connected_components
from matinee.operators.groups import last_per_key
from matinee.operators.joins import skew_join, semi_join, with_size_stats
from matinee.operators.running import (
    as_of_join,
    with_running_aggregates,
    estimate_slice_count,
    with_block,
)
from matinee.plans.requests import filter_unprocessed
from matinee.plans.screenings.guards import (
    CINEMA_DAY_KEY,
    MAX_PER_DAY,
    MIN_PER_DAY,
    count_daily_screenings_for_batch,
)
from matinee.plans.screenings.maintenance import (
    get_affected_screenings,
    write_screening_changes,
)
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

JOURNAL = "screening_replay_outcome"
GUARDED_CHANGE = "guarded_change"


def replay_screening_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_per_day: int = MIN_PER_DAY,
    max_per_day: int = MAX_PER_DAY,
) -> DataFrame:
    """Apply all screening changes sequentially, so that freed slots can be reused.

    Screenings are keyed by id alone, so an update can move one to another cinema. Each change's
    outcome is applied, day_full, last_of_day or not_found. ``day_count`` is the count that it was
    validated against.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=GUARDED_CHANGE) as release:
        process_changes(warehouse, release, min_per_day, max_per_day)
    return warehouse.table(JOURNAL).select(
        "seq", "screening_id", "outcome", "day_count"
    )


def process_changes(
    warehouse: Warehouse, release: Release, min_per_day: int, max_per_day: int
) -> None:
    """Evaluate and journal pending changes, then apply the accepted ones with their row images."""
    changes = filter_by_operation(warehouse.table("screening_change")).drop(
        "changed_at"
    )
    changes = materialize(
        filter_unprocessed(changes, warehouse, JOURNAL, "seq").distinct()
    )
    screening = warehouse.table("screening")
    affected = get_affected_screenings(warehouse, changes)
    stored = with_size_stats(affected.dropna(subset="seq").select(screening.columns))
    release.append(
        JOURNAL, replay_changes(changes, stored, screening, min_per_day, max_per_day)
    )
    outcomes = release.added(JOURNAL)
    is_applied = F.col("outcome") == "applied"
    release.append("refused_screening_change", outcomes.filter(~is_applied))
    latest_applied = last_per_key(outcomes.filter(is_applied), "screening_id", "seq")
    images = _build_change_images(outcomes.filter(is_applied), stored)
    write_screening_changes(warehouse, release, latest_applied, images, affected)


def _build_change_images(applied: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the before and after row images for each applied change.

    The before image comes from the previous change, or from the stored row if there is none.
    """
    row = F.struct("film_id", *CINEMA_DAY_KEY)
    # The outer struct distinguishes a previous delete (null row) from no previous change.
    after_image = F.struct(F.when(F.col("op") != DELETE, row).alias("row"))
    with_previous = with_running_aggregates(
        applied, "screening_id", "seq", lasts={"left": after_image}
    )
    before_image = F.when(F.isnull("left"), F.col("stored")).otherwise(
        F.col("left.row")
    )
    with_stored = with_previous.join(
        stored.select("screening_id", row.alias("stored")), "screening_id", "left"
    )
    before = (
        with_stored.withColumn("old", before_image)
        .dropna(subset="old")
        .select("seq", "screening_id", "old.*")
    )
    return row_images(
        before, applied.filter(F.col("op") != DELETE).select(*before.columns)
    )


def replay_changes(
    changes: DataFrame,
    stored: DataFrame,
    screening: DataFrame,
    min_per_day: int,
    max_per_day: int,
) -> DataFrame:
    """Add ``outcome`` and ``day_count`` to the deduplicated ``changes``.

    ``stored`` holds the distinct rows of ``screening`` that the changes reference. Per-screening
    state is assembled first, so attaching it shuffles the changes only once.
    """
    evaluate = partial(
        _evaluate_blocks, min_per_day=min_per_day, max_per_day=max_per_day
    )
    upserts = changes.filter(F.col("op") != DELETE)
    screening_days = union_all(
        df.select("screening_id", *CINEMA_DAY_KEY) for df in (stored, upserts)
    ).dropna()
    counts = count_daily_screenings_for_batch(screening, screening_days).select(
        _cinema_day_key().alias("day"), "day_count"
    )
    placements = stored.select(
        "screening_id", F.lit(True).alias("exists"), _cinema_day_key().alias("from_day")
    )
    initial_state = skew_join(placements, _as_source_day_counts(counts), "from_day")
    initial_state = initial_state.join(_lanes(screening_days), "screening_id", "full")
    target_day = F.when(F.col("op") != DELETE, _cinema_day_key()).alias("day")
    steps = skew_join(
        changes.select("seq", "op", "screening_id", target_day), counts, "day"
    )
    steps = skew_join(steps, initial_state, "screening_id")
    steps = materialize(steps.withColumn("lane", F.coalesce("lane", "screening_id")))
    if estimate_slice_count(steps, "lane", "seq"):
        steps = with_block(steps, "lane", "seq", rows_per_task(steps.sparkSession))
        outcomes = _replay_until_converged(
            materialize(evaluate(steps)), placements, counts, evaluate
        )
    else:
        outcomes = evaluate(steps.withColumn("block", F.lit(0)))
    return changes.join(outcomes.select("seq", "outcome", "day_count"), "seq")


def _cinema_day_key() -> Column:
    """Combine the cinema and date into a single key, which is null if the date is null."""
    return F.concat(
        F.col("cinema_id").cast("string"), F.lit("/"), F.unix_date("screening_date")
    )


def _lanes(screening_days: DataFrame) -> DataFrame:
    """Assign each dated screening a ``lane``, its connected component of cinema days.

    Vertices are cinema days, and only screenings that move add edges. Vertex id collisions are
    harmless: they only merge lanes that could have been evaluated independently.
    """
    vertex_id = F.shiftleft("cinema_id", 24).bitwiseXOR(
        F.unix_date("screening_date").cast("long")
    )
    memberships = screening_days.select(
        vertex_id.alias("member"), F.col("screening_id").alias("group")
    )
    min_vertices = memberships.groupBy("group").agg(F.min("member").alias("member"))
    return skew_join(min_vertices, connected_components(memberships), "member").select(
        F.col("group").alias("screening_id"),
        F.coalesce("component", "member").alias("lane"),
    )


def _replay_until_converged(
    outcomes: DataFrame, placements: DataFrame, counts: DataFrame, evaluate: Callable
) -> DataFrame:
    """Re-evaluate speculative blocks from the last finalized state until all blocks are final."""
    placements, counts = (
        df.withColumn("block", F.lit(0)) for df in (placements, counts)
    )
    decision_columns = ["lane", "block", "seq", "outcome", "left_day"]
    progress = outcomes.withColumn("certain", F.lit(0))
    is_speculative = is_true(F.expr("block > certain"))
    finalized_dfs = []
    while True:
        finalized_dfs.append(progress.filter(~is_speculative).drop("certain"))
        speculative = progress.filter(is_speculative).drop("certain")
        if speculative.isEmpty():
            return union_all(finalized_dfs)
        pending_lanes = materialize(speculative.select("lane").distinct())
        newly_finalized = semi_join(
            finalized_dfs[-1], pending_lanes, "lane", unique=True
        )
        placements = last_per_key(
            _update_placements(placements, newly_finalized), "screening_id", "block"
        )
        placements = materialize(semi_join(placements, speculative, "screening_id"))
        required_days = speculative.select("day").union(placements.select("from_day"))
        counts = last_per_key(
            _update_day_counts(counts, newly_finalized), "day", "block"
        )
        counts = materialize(semi_join(counts, required_days, "day"))
        steps = _with_block_start_state(
            speculative.drop("outcome", "day_count", "left_day"),
            _update_placements(placements, speculative),
            materialize(_update_day_counts(counts, speculative)),
        )
        outcomes = materialize(evaluate(steps))
        changed = outcomes.select(*decision_columns).subtract(
            speculative.select(*decision_columns)
        )
        first_changed_blocks = changed.groupBy("lane").agg(
            F.min("block").alias("certain")
        )
        progress = materialize(skew_join(outcomes, first_changed_blocks, "lane"))


def _with_block_start_state(
    steps: DataFrame, placements: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add each step's placement and source and target day counts as of the start of its block."""
    lookups = {
        "screening_id": placements,
        "day": counts,
        "from_day": _as_source_day_counts(counts),
    }
    for join_key, versions in lookups.items():
        steps = materialize(as_of_join(steps, versions, join_key, "block", "seq"))
    return steps


def _as_source_day_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumnsRenamed({"day": "from_day", "day_count": "from_count"})


def _get_applied_changes(outcomes: DataFrame) -> DataFrame:
    """Return applied changes, shifted to the next ``block``, whose starting state includes them."""
    return outcomes.filter("outcome = 'applied'").withColumn(
        "block", F.col("block") + 1
    )


def _update_placements(placements: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Append each changed screening's new placement, effective from ``block``."""
    latest_changes = last_per_key(
        _get_applied_changes(outcomes), ["screening_id", "block"], "seq"
    )
    exists = (F.col("op") != DELETE).alias("exists")
    return placements.unionByName(
        latest_changes.select(
            "screening_id", "block", exists, F.col("day").alias("from_day")
        )
    )


def _update_day_counts(counts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return cinema day counts effective from ``block``, with at most one row per day and block."""
    running_window = Window.partitionBy("day").orderBy("block")
    return (
        counts.select("day", "day_count", "block")
        .union(_get_applied_changes(outcomes).select("day", F.lit(1), "block"))
        .union(_get_applied_changes(outcomes).select("left_day", F.lit(-1), "block"))
        .dropna(subset="day")
        .groupBy("day", "block")
        .agg(F.sum("day_count").alias("net"))
        .select("day", "block", F.sum("net").over(running_window).alias("day_count"))
    )


def _evaluate_blocks(
    steps: DataFrame, *, min_per_day: int, max_per_day: int
) -> DataFrame:
    """Evaluate each block independently, using the schedule state attached to its steps."""
    change_columns = ["seq", "op", "screening_id", "day"]
    return walk_groups(
        steps,
        ["lane", "block"],
        "seq",
        [
            *change_columns,
            coalesce_zero("day_count"),
            is_true("exists"),
            "from_day",
            coalesce_zero("from_count"),
        ],
        partial(_evaluate_steps, min_per_day, max_per_day),
        """seq BIGINT, op STRING, screening_id BIGINT, day STRING,
        outcome STRING, day_count BIGINT, left_day STRING""",
    )


def _evaluate_steps(
    min_per_day: int, max_per_day: int, steps: Iterator[tuple]
) -> Iterator[tuple]:
    counts, placements = {}, {}
    for seq, op, screening_id, day, day_count, exists, from_day, from_count in steps:
        counts.setdefault(day, day_count)
        counts.setdefault(from_day, from_count)
        counts[None] = 0
        exists, from_day = placements.get(screening_id, (exists, from_day))
        if op != DELETE:
            checked_count = counts[day]
            new_placement = (True, day)
            outcome = "applied" if checked_count < max_per_day else "day_full"
        elif exists:
            checked_count = counts[from_day]
            new_placement = (False, None)
            outcome = "applied" if checked_count > min_per_day else "last_of_day"
        else:
            checked_count, outcome = None, "not_found"
        if outcome == "applied":
            placements[screening_id] = new_placement
            counts[from_day] -= 1
            counts[new_placement[1]] += 1
        yield seq, op, screening_id, day, outcome, checked_count, from_day
