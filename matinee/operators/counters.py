"""Bounded counters that reject increments above a ceiling and decrements below a floor."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.folds import walk_groups
from matinee.operators.joins import Keys, to_key_list
from matinee.operators.running import with_running_aggregates, estimate_slice_count
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize

# Appending to an array copies it, so counts are accumulated in chunks of this size.
MOVES_PER_CHUNK = 64


def bounded_counts(steps: DataFrame, keys: Keys, floor: int, ceiling: int) -> DataFrame:
    """Apply each key's steps in order to a bounded counter.

    ``steps`` has the keys, a unique ``seq``, a ``step`` of 1 or -1 and the key's ``opening``
    count, which may be out of bounds. An increment requires a count below ``ceiling`` and a
    decrement requires one above ``floor``; a rejected step leaves the count unchanged.

    The result has the keys, ``seq``, ``step``, ``accepted`` and ``count_after``.
    """
    keys = to_key_list(keys)
    group_keys = keys
    if estimate_slice_count(steps, keys, "seq"):
        steps = _split_into_blocks(steps, keys, floor, ceiling)
        group_keys = [*keys, "block"]
    moves = F.sort_array(F.collect_list(F.struct("seq", "step"))).alias("moves")
    grouped = steps.groupBy(*group_keys).agg(
        moves, F.max("opening").cast("long").alias("opening")
    )
    before, after = (F.slice("counts", start, F.size("moves")) for start in (1, 2))
    return (
        grouped.withColumn("counts", _running_counts(floor, ceiling))
        .select(
            *keys,
            F.inline(F.arrays_zip("moves", before.alias("old"), after.alias("new"))),
        )
        .selectExpr(*keys, "moves.*", "old <> new AS accepted", "new AS count_after")
    )


def _running_counts(floor: int, ceiling: int) -> Column:
    """Return an array of the ``opening`` count followed by the count after each of the ``moves``."""

    def apply_move(counts: Column, move: Column) -> Column:
        count = F.element_at(counts, -1)
        is_allowed = F.when(move.step > 0, count < ceiling).otherwise(count > floor)
        return F.array_append(
            counts, F.when(is_allowed, count + move.step).otherwise(count)
        )

    def apply_chunk(chunks: Column, start: Column) -> Column:
        initial_counts = F.slice(F.element_at(chunks, -1), -1, 1)
        counts = F.aggregate(
            F.slice("moves", start, MOVES_PER_CHUNK), initial_counts, apply_move
        )
        return F.array_append(chunks, F.slice(counts, 2, MOVES_PER_CHUNK))

    chunk_starts = F.sequence(F.lit(1), F.size("moves"), F.lit(MOVES_PER_CHUNK))
    return F.flatten(
        F.aggregate(chunk_starts, F.array(F.array("opening")), apply_chunk)
    )


def _split_into_blocks(
    steps: DataFrame, keys: list[str], floor: int, ceiling: int
) -> DataFrame:
    """Split hot keys into blocks, setting each ``opening`` to the previous block's final count.

    A step is an addition followed by a clamp, and any sequence of steps composes into a single
    addition and clamp. Blocks can therefore be summarised in parallel, and only the summaries are
    applied sequentially. A count that starts out of bounds can only move toward the valid range,
    which is modelled as a bound that tracks the count until it is back in range.
    """
    totals = with_running_aggregates(
        steps, keys, "seq", sums={"earlier": F.lit(1), "net": F.col("step")}
    )
    increments = F.expr("(earlier + 1 + net + step) div 2")
    decrements = F.col("earlier") + 1 - increments
    blocks = materialize(
        totals.select(
            *steps.columns,
            F.expr(f"earlier div {rows_per_task(steps.sparkSession)}").alias("block"),
            F.least(F.lit(floor), F.col("opening") + increments).alias("low"),
            F.greatest(F.lit(ceiling), F.col("opening") - decrements).alias("high"),
        )
    )
    summaries = walk_groups(
        blocks,
        [*keys, "opening", "block"],
        "seq",
        ["step", "low", "high"],
        _summarise_block,
        "step BIGINT, low BIGINT, high BIGINT",
    )
    opening_counts = walk_groups(
        summaries,
        keys,
        "block",
        ["block", "opening", "step", "low", "high"],
        _propagate_opening_counts,
        "block BIGINT, opening BIGINT",
    )
    return blocks.drop("opening").join(opening_counts, [*keys, "block"])


def _clamp(value: float, low: int, high: int) -> int:
    return min(max(value, low), high)


def _summarise_block(steps: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
    net_change = 0
    lower_bound = -math.inf
    upper_bound = math.inf
    for step, low, high in steps:
        net_change += step
        lower_bound = _clamp(lower_bound + step, low, high)
        upper_bound = _clamp(upper_bound + step, low, high)
    yield net_change, lower_bound, upper_bound


def _propagate_opening_counts(summaries: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    count = None
    for block, opening, step, low, high in summaries:
        count = opening if count is None else count
        yield block, count
        count = _clamp(count + step, low, high)
