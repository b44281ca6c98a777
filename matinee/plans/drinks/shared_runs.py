"""Compose a chain's price increases once for reuse by menus that also have their own increases.

An increase adds 1 to prices below its limit. Any segment of n increases composes into a similar
step function: it has n distinct thresholds and adds the number of thresholds above the price. This
avoids replaying a chain's calls for each menu. Between two menu-specific calls, only a few
precomposed segments are applied, each with one binary search per price.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.operators.folds import walk_groups
from matinee.operators.joins import skew_join
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize


def apply_thresholds(price: int, thresholds: list[int]) -> int:
    """Add 1 to ``price`` for each threshold above it. Thresholds must be sorted ascending."""
    return price + len(thresholds) - bisect_right(thresholds, price)


def compose_thresholds(first: list[int], second: list[int]) -> list[int]:
    """Return the thresholds equivalent to applying ``first`` and then ``second``.

    Each threshold in ``second`` maps to the lowest price that reaches it after ``first``.
    """
    count = len(first)
    output_prices = [
        threshold + count - 1 - index for index, threshold in enumerate(first)
    ]
    return sorted(
        first + [limit - count + bisect_left(output_prices, limit) for limit in second]
    )


class ThresholdSegmentTree:
    """An append-only list of limits whose aligned power-of-two segments are composed lazily."""

    def __init__(self) -> None:
        self.limits: list[int] = []
        self._composed: dict[tuple[int, int], list[int]] = {}

    def since(self, start: int) -> Iterator[list[int]]:
        """Yield O(log n) segments covering the increases from index ``start`` onward."""
        while remaining := len(self.limits) - start:
            length = 1 << remaining.bit_length() - 1
            length = min(length, start & -start or length)
            yield self._run(start, length)
            start += length

    def _run(self, start: int, length: int) -> list[int]:
        if length == 1:
            return self.limits[start : start + 1]
        if (start, length) not in self._composed:
            half = length // 2
            self._composed[start, length] = compose_thresholds(
                self._run(start, half), self._run(start + half, half)
            )
        return self._composed[start, length]


def compute_final_prices(
    start_prices: DataFrame, chain_increases: DataFrame, menu_increases: DataFrame
) -> DataFrame:
    """Compute the ``final`` price per ``menu_id`` and ``start`` (a ``since``, ``price`` struct).

    Each menu in ``start_prices`` belongs to a ``chain``. ``chain_increases`` holds the ``call_id``
    and limit (``below``) of each chain's increases, and ``menu_increases`` those of individual
    menus. A chain's menus are hashed into buckets (``lane``) of roughly one task's worth of
    prices, and its increases are replicated to every bucket.
    """
    bucket_size = rows_per_task(start_prices.sparkSession)
    bucket_counts = materialize(
        start_prices.groupBy("chain").agg(
            F.ceil(F.count("*") / bucket_size).alias("lanes")
        )
    )
    bucket = F.pmod(F.xxhash64("menu_id"), "lanes")
    bucketed_prices = skew_join(
        start_prices, bucket_counts, "chain", "inner"
    ).withColumn("lane", bucket)
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    events = [
        bucketed_prices.selectExpr(
            "chain", "lane", "menu_id", "start.since AS call_id", "start.price"
        ),
        skew_join(
            menu_increases,
            bucketed_prices.select("menu_id", "chain", "lane").distinct(),
            "menu_id",
            "inner",
        ),
        skew_join(chain_increases, bucket_counts, "chain", "inner").withColumn(
            "lane", all_buckets
        ),
    ]
    final_prices = walk_groups(
        union_all(events, fill=True),
        ["chain", "lane"],
        "call_id",
        ["menu_id", "call_id", "price", "below"],
        partial(_process_partition, bucket_size),
        "menu_id BIGINT, since BIGINT, price BIGINT, final BIGINT",
    )
    return final_prices.select(
        "menu_id", F.struct("since", "price").alias("start"), "final"
    )


def _process_partition(block: int, events: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one bucket's events, buffering chain increases and applying them lazily.

    A menu is updated at its own events, and all menus once ``block`` increases are buffered.
    """
    tree, offsets, entries_by_menu = ThresholdSegmentTree(), {}, defaultdict(list)

    def apply_to_menu(menu_id: int, thresholds: list[int]) -> None:
        for entry in entries_by_menu[menu_id]:
            entry[-1] = apply_thresholds(entry[-1], thresholds)

    def apply_pending(*menu_ids: int) -> None:
        for menu_id in menu_ids:
            for thresholds in tree.since(offsets.get(menu_id, 0)):
                apply_to_menu(menu_id, thresholds)
            offsets[menu_id] = len(tree.limits)

    for menu_id, call_id, price, limit in events:
        if menu_id is None:
            tree.limits.append(limit)
            if len(tree.limits) == block:
                apply_pending(*entries_by_menu)
                tree, offsets = ThresholdSegmentTree(), {}
            continue
        apply_pending(menu_id)
        if limit is None:
            entries_by_menu[menu_id].append([menu_id, call_id, price, price])
        else:
            apply_to_menu(menu_id, [limit])
    apply_pending(*entries_by_menu)
    return (
        tuple(entry)
        for menu_entries in entries_by_menu.values()
        for entry in menu_entries
    )
