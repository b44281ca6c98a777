"""Order-dependent operators match a sequential reference, with or without group splitting."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matinee.operators.admission import find_rejected_requests, with_lanes
from matinee.operators.counters import bounded_counts
from matinee.operators.running import (
    as_of_join,
    with_running_aggregates,
    estimate_slice_count,
)
from matinee.plans.drinks.rises import apply_price_increases
from tests.support import assert_same_rows, create_df, limit_task_rows

CLAIM_SCHEMA = (
    "lane INT, resource INT, request BIGINT, available BIGINT, need BIGINT, use BIGINT"
)


@pytest.fixture(params=[100_000, 40], ids=["whole groups", "cut groups"])
def any_task_size(request, spark):
    with limit_task_rows(spark, request.param):
        yield


def test_only_oversized_groups_need_slices(spark):
    df = spark.range(3000).withColumn("key", F.greatest(F.col("id") - 1000, F.lit(0)))
    assert estimate_slice_count(df, "key", "id") == 0
    with limit_task_rows(spark, 100):
        assert 7 <= estimate_slice_count(df, "key", "id") <= 14


def test_running_aggregates(spark, any_task_size):
    choice = random.Random(1).choice
    rows = [
        (choice([1, 1, None, None, 2, 3]), n, choice([None] * 30 + [-4, 9]))
        for n in range(600)
    ]
    rows.insert(0, (1, None, 100))
    expected, totals, latest = [], Counter(), {}
    for key, seq, value in rows:
        expected.append((key, seq, value, totals[key], latest.get(key)))
        if value is not None:
            totals[key] += value
            latest[key] = value
    result_df = with_running_aggregates(
        create_df(spark, "key BIGINT, turn BIGINT, value BIGINT", reversed(rows)),
        "key",
        "turn",
        sums={"total": F.col("value")},
        lasts={"latest": F.col("value")},
    )
    assert_same_rows(result_df, expected)


def test_running_aggregates_over_tens_of_thousands_of_slices(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 2)
    with limit_task_rows(spark, 2):
        counts_df = with_running_aggregates(df, "key", "id", sums={"earlier": F.lit(1)})
    assert counts_df.filter("earlier = id div 2").count() == 100_000


def test_as_of_join(spark, any_task_size):
    rows = [(n, 1 if n % 3 else n % 4, n % 10) for n in range(300)]
    versions = [(1, None, 5), (1, 3, None), (1, 7, 6), (2, 4, 8)]

    def get_price_as_of(key, day):
        prices = [
            value
            for k, valid_from, value in versions
            if k == key and (valid_from or 0) <= day
        ]
        return prices[-1] if prices else None

    result_df = as_of_join(
        create_df(spark, "id BIGINT, key BIGINT, day INT", rows),
        create_df(spark, "key BIGINT, day INT, price BIGINT", versions),
        "key",
        "day",
        "id",
    )
    assert_same_rows(
        result_df, [(n, key, day, get_price_as_of(key, day)) for n, key, day in rows]
    )


def test_bounded_counts(spark, any_task_size):
    choice = random.Random(2).choice
    counts = {initial_count: initial_count for initial_count in (0, 4, 10, 45)}
    steps = [(choice(list(counts)), seq, choice([1, -1])) for seq in range(700)]
    steps = [(0, seq, -1) for seq in range(-50, 0)] + steps
    expected = []
    for key, seq, step in steps:
        accepted = counts[key] < 10 if step == 1 else counts[key] > 1
        counts[key] += step * accepted
        expected.append((key, seq, step, accepted, counts[key]))
    steps_df = create_df(spark, "key BIGINT, seq BIGINT, step INT", steps)
    counts_df = bounded_counts(
        steps_df.withColumn("opening", F.col("key")), "key", 1, 10
    )
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize(
    "uses", [[0, 1, 2, 5], [-3, 1, 2, 5]], ids=["taking", "giving back"]
)
def test_find_rejected_requests(spark, any_task_size, uses):
    rng = random.Random(3)
    capacities = [-1, 8, 20, 40, 999]
    available = {(lane, n): rng.choice(capacities) for lane in (1, 2) for n in range(9)}
    remaining = dict(available)
    claims = []
    rejected = []
    for request in range(150):
        lane = rng.choice([1, 1, 1, 2])
        requested = {
            (lane, n): rng.choice(uses) for n in rng.sample(range(9), request % 3 + 1)
        }
        claims += [
            (*key, request, available[key], abs(amount), amount)
            for key, amount in requested.items()
        ]
        if all(abs(amount) <= remaining[key] for key, amount in requested.items()):
            remaining.update(
                {key: remaining[key] - amount for key, amount in requested.items()}
            )
        else:
            rejected.append((request,))
    assert 20 < len(rejected) < 130
    assert_same_rows(
        find_rejected_requests(create_df(spark, CLAIM_SCHEMA, claims)), rejected
    )


def test_requests_exceeding_task_row_limit_are_resolved_without_replay(spark):
    claims = [
        (1, n, request, 5, amount, amount)
        for request, amount in enumerate([4, 3, 1])
        for n in range(9)
    ]
    with limit_task_rows(spark, 4):
        assert_same_rows(
            find_rejected_requests(create_df(spark, CLAIM_SCHEMA, claims)), [(1,)]
        )


def test_with_lanes_groups_requests_connected_by_shared_resources(spark):
    claims = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (6, "d")]
    requests_by_lane = {}
    for row in with_lanes(
        create_df(spark, "request BIGINT, resource STRING", claims)
    ).collect():
        requests_by_lane.setdefault(row.lane, set()).add(row.request)
    assert sorted(map(sorted, requests_by_lane.values())) == [[1, 2, 3], [4, 5], [6]]


def test_apply_price_increases(spark, any_task_size):
    choice = random.Random(4).choice
    increases = [
        (1 if call_id % 9 else 2, call_id, choice([3, 9, 9, 20, 500]))
        for call_id in range(0, 240, 2)
    ]
    entries = [
        (
            choice([1, 1, 2, 3]),
            drink_id,
            choice([None, 51, 199, 999]),
            choice([None, -900, 0, 8, 19, 499]),
        )
        for drink_id in range(60)
    ]

    def compute_final_price(menu_id, since, price):
        for increase_menu_id, call_id, threshold in increases:
            if (
                increase_menu_id == menu_id
                and call_id > (since or -1)
                and price is not None
                and price < threshold
            ):
                price += 1
        return price

    result_df = apply_price_increases(
        create_df(
            spark,
            "menu_id BIGINT, drink_id BIGINT, since BIGINT, price BIGINT",
            entries,
        ),
        create_df(spark, "menu_id BIGINT, call_id BIGINT, below BIGINT", increases),
    )
    assert_same_rows(
        result_df.select("drink_id", "price"),
        [
            (drink_id, compute_final_price(menu_id, since, price))
            for menu_id, drink_id, since, price in entries
        ],
    )
