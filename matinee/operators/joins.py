"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

Nothing here forces a broadcast: Spark chooses one when the measured size of a side allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import rows_per_task, short_scans, shuffle_partitions
from matinee.sources.scratch import materialize

Keys = str | Sequence[str]

# A batch's keys are grouped into about KEY_BINS bins, then merged into up to MAX_KEY_RANGES ranges.
KEY_BINS = 4096
MAX_KEY_RANGES = 32

_MAX_COALESCE_PARTITIONS = 1 << 24


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())) <= threshold
    )


def _reset_output_partitioning(df: DataFrame) -> DataFrame:
    """Clear the plan's output partitioning without moving any data.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just grouped or joined on the same key would reuse its partitioning, and all rows of a hot key
    would end up in one task.
    """
    return df.coalesce(_MAX_COALESCE_PARTITIONS)


class ShuffleSpec(NamedTuple):
    """The number of ``tasks`` for a join or aggregation of narrow rows; 0 lets Spark choose.

    AQE cannot split explicitly requested partitions, so rows matching the ``hot`` predicate skip
    the repartition and are left to AQE. The predicate depends only on the key and is never null.
    """

    tasks: int = 0
    hot: Column | None = None

    def dealt(self, df: DataFrame, on: Keys) -> DataFrame:
        """Filter out ``hot`` rows and, if ``tasks`` is set, repartition the rest by key."""
        non_skewed_df = df if self.hot is None else df.filter(~self.hot)
        return (
            non_skewed_df.repartition(self.tasks, *to_key_list(on))
            if self.tasks
            else non_skewed_df
        )

    def join_side(self, df: DataFrame, on: Keys) -> DataFrame:
        """Apply ``dealt`` and a sort-merge join hint if ``tasks`` is set.

        The hint prevents a broadcast, as narrow rows take many times their file size in memory.
        """
        return self.dealt(df, on).hint("shuffle_merge") if self.tasks else df

    def written(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, scaling scan parallelism with ``tasks``."""
        with short_scans(df.sparkSession, self.tasks):
            return materialize(df)


ADAPTIVE_SHUFFLE = ShuffleSpec()


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    spread: ShuffleSpec = ADAPTIVE_SHUFFLE,
) -> DataFrame:
    """Join ``lookup_df``, such as a dimension or aggregate, to ``df``, whose keys may be skewed."""
    if spread.tasks:
        non_skewed_df = spread.join_side(df, on).join(
            spread.join_side(lookup_df, on), to_key_list(on), how
        )
        if (is_hot_key := spread.hot) is None:
            return non_skewed_df
        return non_skewed_df.unionByName(
            skew_join(df.filter(is_hot_key), lookup_df.filter(is_hot_key), on, how)
        )
    if can_broadcast(lookup_df):
        return df.join(lookup_df, to_key_list(on), how)
    return _reset_output_partitioning(
        _reset_output_partitioning(df).join(
            _reset_output_partitioning(lookup_df), to_key_list(on), how
        )
    )


def _select_join_keys(df: DataFrame, on: Keys, unique: bool) -> DataFrame:
    keys_df = df.select(*to_key_list(on))
    return keys_df if unique else keys_df.distinct()


def semi_join(
    df: DataFrame,
    other_df: DataFrame,
    on: Keys,
    *,
    unique: bool = False,
    spread: ShuffleSpec = ADAPTIVE_SHUFFLE,
) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``. Null keys never match.

    Here and in ``anti_join`` and ``flag_matches``, ``unique`` declares that ``other_df`` has no
    duplicate keys, which saves a shuffle.
    """
    keys_df = _select_join_keys(other_df, on, unique)
    return skew_join(df, keys_df, on, "left_semi", spread=spread).select(*df.columns)


def anti_join(
    df: DataFrame, other_df: DataFrame, on: Keys, *, unique: bool = False
) -> DataFrame:
    """Return the rows whose join key is not in ``other_df``, including rows with a null key."""
    return skew_join(
        df, _select_join_keys(other_df, on, unique), on, "left_anti"
    ).select(*df.columns)


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: Keys, flag_col: str, *, unique: bool = False
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's join key exists in ``other_df``."""
    keys_df = _select_join_keys(other_df, on, unique).withColumn(flag_col, F.lit(True))
    return skew_join(df, keys_df, on).withColumn(flag_col, F.col(flag_col).isNotNull())


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize rows filtered from a large table, if needed, so Spark has accurate size stats.

    Spark estimates a filter's output to be as large as its input, and would shuffle the other
    side of a join before runtime statistics correct the estimate.
    """
    return df if can_broadcast(df) else materialize(df)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Return a subset of ``table`` containing at least the rows whose key is in ``batch``.

    An outer join or aggregation shuffles the whole table even for a handful of requests. If the
    batch can be broadcast and the table cannot, the matching rows are selected in one scan and
    materialized. Otherwise prefiltering would only add work, so the table is returned unchanged.
    """
    keys_df = batch.select(*to_key_list(on))
    if can_broadcast(table) or not can_broadcast(keys_df):
        return table
    return materialize(
        table.join(keys_df, to_key_list(on), "left_semi").select(*table.columns)
    )


def filter_by_key_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a subset of ``table`` with at least the rows whose integer ``key`` is in ``batch``.

    A join scans the full table, however few keys it needs. Range predicates on those keys are
    pushed down to the scan, which skips non-matching row groups. This helps when ids increase
    over time and the batch targets recent rows. A broadcastable table is returned unchanged.
    """
    return (
        table
        if can_broadcast(table)
        else table.filter(build_range_predicate(key, compute_key_ranges(batch, key)))
    )


def compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return up to ``MAX_KEY_RANGES`` inclusive ranges covering the batch's integer ``key``."""
    keys_df = batch.select(key).dropna()
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key == max_key:
        return [] if min_key is None else [(min_key, max_key)]
    bin_width = F.lit((max_key - min_key) // KEY_BINS + 1)
    bins = keys_df.groupBy(F.call_function("div", F.col(key), bin_width)).agg(
        F.min(key), F.max(key)
    )
    gaps = [
        (end, start) for (_, _, end), (_, start, _) in pairwise(sorted(bins.collect()))
    ]
    widest_gaps = nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    adjacent_gaps = pairwise([(None, min_key), *sorted(widest_gaps), (max_key, None)])
    return [(start, end) for (_, start), (end, _) in adjacent_gaps]


def build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate matching keys in any of ``ranges`` that can be pushed down to Parquet."""
    conditions = (
        f"(`{key}` >= {low:d}L AND `{key}` <= {high:d}L)" for low, high in ranges
    )
    return F.expr(" OR ".join(conditions) or "false")


def cross_join_axes(long_axis: DataFrame, short_axis: DataFrame) -> DataFrame:
    """Cross join two report axes to produce every cell, including empty combinations.

    The long axis is salted with one value per shuffle partition and the short axis is replicated
    for each salt, giving a balanced equi-join in which neither side has to fit in memory.
    """
    num_salts = shuffle_partitions(long_axis.sparkSession)
    salted_df = long_axis.withColumn(
        "_lane", F.pmod(F.hash(*long_axis.columns), F.lit(num_salts))
    )
    replicated_df = short_axis.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, "_lane").drop("_lane")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, left_id: str
) -> DataFrame:
    """Inner join on a key that may have many rows on both sides.

    Spark detects skew from a task's input size, but here the output can be the product of both
    sides. Each key's left rows are therefore salted by ``left_id``, with as many salt values as
    its output size requires.
    """
    spark = left.sparkSession
    num_partitions = shuffle_partitions(spark)
    key_counts = (
        left.groupBy(on)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(on).agg(F.count("*").alias("_right")), on)
    )
    required_salts = F.ceil(F.col("_left") / rows_per_task(spark) * F.col("_right"))
    skewed_keys = key_counts.select(
        on, F.least(required_salts, "_left", F.lit(num_partitions)).alias("_lanes")
    )
    skewed_keys = skewed_keys.filter(F.col("_lanes") > 1)
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_df = skew_join(left, skewed_keys, on).withColumn(
        "_lane", F.pmod(F.xxhash64(left_id), num_salts)
    )
    replicated_df = skew_join(right, skewed_keys, on).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    partitioned_df = salted_df.drop("_lanes").repartition(num_partitions, on, "_lane")
    return partitioned_df.join(
        replicated_df.drop("_lanes").hint("shuffle_merge"), [on, "_lane"]
    ).drop("_lane")
