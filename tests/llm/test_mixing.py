"""Tests for source mix targets and for balanced, unbiased sampling with the cube method."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from matinee.llm.cube import balanced_sample, run_flight_phase
from matinee.llm.mixing import plan_mix, apply_mix_plan
from matinee.llm.queries import plan_training_mix, read_table, source_mix
from tests.llm.support import add_conflicting_columns, table

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    assert sum(row.occurrences for row in plan) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(
            0 <= r.copies <= 2 * r.occurrences and r.taken == r.copies * r.size
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = (0, 3, 3, 3, 8, 20, 21, 90)
    probabilities = (0.3, 0.5, 0.5, 0.1, 0.9, 1.0, 0.4, 0.6)
    results = [
        run_flight_phase(sizes, probabilities, random.Random(seed))
        for seed in range(4000)
    ]
    for result in results:
        assert sum(0 < probability < 1 for probability in result) <= 2
        assert sum(result) == pytest.approx(sum(probabilities))
        assert sum(
            s * (a - b) for s, a, b in zip(sizes, result, probabilities)
        ) == pytest.approx(0, abs=1e-6)
    assert [sum(column) / len(results) for column in zip(*results)] == pytest.approx(
        probabilities, abs=0.03
    )


def test_multi_block_stratum_sample_is_balanced_and_deterministic(spark):
    rng = random.Random(1)
    rows = [
        (key, int(key < 30), int(rng.lognormvariate(4, 1)), 0.37) for key in range(1500)
    ]
    units = table(spark, "key long, stratum int, size long, chance double", rows)
    sample = dict(balanced_sample(units, block_size=40).collect())
    assert sample == dict(
        balanced_sample(units.repartition(3), block_size=40).collect()
    )
    for stratum in (0, 1):
        errors = [
            (sample[key] - probability, size)
            for key, s, size, probability in rows
            if s == stratum
        ]
        assert abs(sum(error for error, _ in errors)) < 2
        assert (
            abs(sum(e * size for e, size in errors))
            <= max(size for _, size in errors) / 2
        )


def test_handles_edge_case_rows(spark):
    sources = ["big", "big", "big", "Z", "￿", "😀", None]
    rows = [(i, sources[i % 7], "w w\x0b" * (i % 23)) for i in range(140)]
    rows += [
        (200, "void", None),
        (201, "void", ""),
        (None, "big", "a b"),
        (202, "big", "w " * 3000),
    ]
    rows += [(203, "big", "said again")] * 25 + [(203, None, "said again")]
    docs = add_conflicting_columns(table(spark, SOURCE_DOCUMENT_SCHEMA, rows))
    plan = plan_training_mix(docs)
    plan_rows = plan.collect()
    assert_meets_targets(plan_rows, rows)
    mixed = apply_mix_plan(docs, plan).collect()
    assert set(mixed) <= set(docs.collect())
    assert Counter(row[:2] for row in mixed) == Counter(
        {(r.doc_id, r.source): r.copies for r in plan_rows}
    )


def test_unweighted_sources_are_excluded_and_repeats_are_capped(spark):
    docs = table(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "a", "w " * 600_000), (2, "b", "x y z"), (3, "c", "x")],
    )
    weights = table(spark, "source string, weight double", [("a", 1.0), ("c", None)])
    plan = plan_mix(docs, weights, scale=100, max_repeats=3)
    assert dict(plan.select("doc_id", "copies").collect()) == {1: 3, 2: 0, 3: 0}


def test_query_meets_source_targets(spark, delivered_dir):
    rows = read_table(spark, delivered_dir, "documents")[
        "doc_id", "source", "text"
    ].collect()
    assert_meets_targets(source_mix(spark, delivered_dir).collect(), rows)
