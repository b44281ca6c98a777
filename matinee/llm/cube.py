"""Balanced sampling by the cube method (Deville and Tillé, 2004), in blocks (Chauvet, 2009).

The flight phase updates three undecided inclusion probabilities at a time along the direction
that preserves both their sum and their size-weighted sum, until one of them reaches 0 or 1. Each
step has zero mean, so every unit's inclusion probability is preserved in expectation. A block is
left with at most two undecided units. These are pooled and the flight phase is repeated until
each stratum has at most two left for the landing phase.
"""

from __future__ import annotations

import random
from collections import deque
from collections.abc import Iterator
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.operators.folds import walk_groups
from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialize

_DECISION_TOLERANCE = 1e-9


def balanced_sample(
    units: DataFrame, *, seed: int = 0, block_size: int = 2048
) -> DataFrame:
    """Draw a balanced sample and return each unit's ``key`` and ``chosen`` flag (0 or 1).

    ``units`` must have a unique ``key``, a non-null ``stratum``, a ``size`` and an inclusion
    probability ``chance``. Per stratum, the total sampled size differs from its expectation by at
    most half of the largest size, and the sample count differs from its expectation by less than
    two. The sample depends only on the rows and the arguments, not on the input partitioning.
    """
    if block_size < 4:
        raise ValueError(f"A block needs room for at least 4 units, not {block_size}")
    block_counts = units.groupBy("stratum").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    pending_df = skew_join(
        units.select("key", "stratum", "size", "chance"), block_counts, "stratum"
    )
    output_schema = (
        f"key {units.schema['key'].dataType.simpleString()}, size long, chance double"
    )
    is_decided = F.col("chance").isin(0, 1)
    decided_dfs = []
    for level in count():
        key_hash = F.xxhash64(F.lit(seed), F.lit(level), "key")
        updated_df = materialize(
            walk_groups(
                pending_df.withColumn("block", F.pmod(key_hash, "blocks")),
                ["stratum", "blocks", "block"],
                ["size", "key"],
                ["key", "size", "chance", key_hash, F.col("blocks") == 1],
                _sample_block,
                output_schema,
            )
        )
        decided_dfs.append(
            updated_df.filter(is_decided).select("key", F.col("chance").cast("int"))
        )
        pending_df = updated_df.filter(~is_decided).withColumn(
            "blocks", F.ceil(2 * F.col("blocks") / block_size)
        )
        if pending_df.isEmpty():
            return union_all(decided_dfs).toDF("key", "chosen")


def _sample_block(rows: Iterator[tuple]) -> Iterator[tuple]:
    keys, sizes, probs, key_hashes, is_final_block = zip(*rows)
    rng = random.Random(min(key_hashes))
    probs = run_flight_phase(sizes, probs, rng)
    return zip(
        keys,
        sizes,
        run_landing_phase(sizes, probs, rng) if is_final_block[0] else probs,
    )


def _snap_probability(chance: float) -> float:
    return (
        float(round(chance))
        if abs(chance - round(chance)) < _DECISION_TOLERANCE
        else chance
    )


def run_flight_phase(
    sizes: tuple[int, ...], probs: tuple[float, ...], rng: random.Random
) -> list[float]:
    """Move all but at most two probabilities to 0 or 1, preserving expected count and total size.

    Units must be sorted by ascending size. Each step shifts probability between the two largest
    undecided units and adjusts the smallest to preserve the count. This tends to leave small
    units for the landing phase.
    """
    probs = list(map(_snap_probability, probs))
    undecided = deque(unit for unit, prob in enumerate(probs) if 0 < prob < 1)
    while len(undecided) > 2:
        a, c, b = undecided.popleft(), undecided.pop(), undecided.pop()
        direction = {
            a: sizes[b] - sizes[c],
            b: sizes[c] - sizes[a],
            c: sizes[a] - sizes[b],
        }
        components = [(unit, coef) for unit, coef in direction.items() if coef] or [
            (a, 1),
            (b, -1),
        ]
        max_forward = min(
            ((coef > 0) - probs[unit]) / coef for unit, coef in components
        )
        max_backward = min(
            (probs[unit] - (coef < 0)) / coef for unit, coef in components
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, coef in components:
            probs[unit] = _snap_probability(probs[unit] + step * coef)
        undecided.extendleft(unit for unit in (a,) if 0 < probs[unit] < 1)
        undecided.extend(unit for unit in (b, c) if 0 < probs[unit] < 1)
    return probs


def run_landing_phase(
    sizes: tuple[int, ...], probs: list[float], rng: random.Random
) -> list[float]:
    """Round the remaining probabilities to minimize total size error, then count error."""
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def score_imbalance(outcome: tuple[float, ...]) -> tuple[float, ...]:
        errors = {
            unit: selected - probs[unit] for unit, selected in zip(undecided, outcome)
        }
        size_error = sum(sizes[unit] * error for unit, error in errors.items())
        return abs(size_error), abs(sum(errors.values())), rng.random()

    best_outcome = dict(
        zip(
            undecided,
            min(product((0.0, 1.0), repeat=len(undecided)), key=score_imbalance),
        )
    )
    return [best_outcome.get(unit, prob) for unit, prob in enumerate(probs)]
