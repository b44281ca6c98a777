"""Check chain-wide price increases composed as step functions against per-call increments of 1."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.plans.drinks import shared_runs
from matinee.plans.drinks.maintenance import maintain_drink_menus
from matinee.plans.drinks.prices import raise_drink_prices
from matinee.plans.drinks.shared_runs import ThresholdSegmentTree, apply_thresholds
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    call,
    limit_task_rows,
    write_tables,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 25), max_size=70), st.integers(0, 70))
def test_composed_thresholds_match_sequential_increments(limits, start):
    tree = ThresholdSegmentTree()
    start = min(start, len(limits))
    tree.limits += limits
    for price in range(-80, 30):
        expected = price
        for limit in limits[start:]:
            expected += expected < limit
        for thresholds in tree.since(start):
            price = apply_thresholds(price, thresholds)
        assert price == expected


@pytest.fixture
def walked(monkeypatch):
    """Record the input row count of each call to ``shared_runs.walk_groups``."""
    row_counts = []
    original_walk_groups = shared_runs.walk_groups

    def walk_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_walk_groups(df, *args)

    monkeypatch.setattr(shared_runs, "walk_groups", walk_groups_spy)
    return row_counts


def make_chain_branches(menu_ids: range) -> list[tuple]:
    """Build lookup rows linking each menu to the name "Chain" and to a unique branch name."""
    restaurants = [(name, n) for n in menu_ids for name in ("Chain", f"Branch {n}")]
    return [(n, "menu") for n in menu_ids] + [
        (n, "restaurant", *r) for n, r in enumerate(restaurants)
    ]


def test_chain_with_branch_names_scales_linearly_in_calls_and_entries(
    spark, tmp_path, walked
):
    # Joining every call to every menu would produce 900 million price increases.
    # Each price limit is one higher than the previous one.
    menu_ids = range(30_000)
    calls = [(name, n + 1) for n in menu_ids for name in ("Chain", f"Branch {n}")]
    data_dir = write_tables(
        tmp_path,
        lookup_entry=make_chain_branches(menu_ids),
        menu_entry=[(n, "drink", 1, [-(10**9), 17, 40_000][n % 3]) for n in menu_ids],
        routine_call=[
            call(n, "raise_drinks", restaurant_name=name, price=limit)
            for n, (name, limit) in enumerate(calls)
        ],
    )
    prices_df = (
        raise_drink_prices(spark, data_dir).select("old_price", "price").distinct()
    )
    assert_same_rows(
        prices_df, [(-(10**9), 30_001 - 10**9), (17, 30_000), (40_000, 40_000)]
    )
    assert walked == [len(calls) + len(menu_ids)]


def test_overlapping_chains_and_added_entries_match_reference_across_tasks(
    spark, tmp_path, walked
):
    menu_ids = range(12)
    chain_names = ["Chain", "Chain", "Franchise"]
    calls = []
    for n in range(200):
        name = chain_names[n % 3] if n % 4 else f"Branch {n % 11}"
        calls.append(
            call(2 * n, "raise_drinks", restaurant_name=name, price=n * 37 % 90)
        )
        if n % 9 == 0:
            calls.append(
                call(
                    2 * n + 1,
                    "add_drink",
                    drink_name=f"Tea {n}",
                    menu_id=n % 13,
                    price=n % 7,
                )
            )
    data_dir = write_tables(
        tmp_path,
        lookup_entry=make_chain_branches(menu_ids)
        + [(100 + n, "restaurant", "Franchise", n) for n in menu_ids[::2]],
        menu_entry=[
            (n, "drink", d, d * 5 - n or None)
            for n in menu_ids
            for d in range(4 if n else 30)
        ],
        routine_call=calls,
    )
    with limit_task_rows(spark, 20):
        assert_matches_reference(
            maintain_drink_menus(spark, data_dir), maintain_drink_menus, data_dir
        )
    assert walked
