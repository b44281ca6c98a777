"""Per-key row selection using aggregation, which reduces skewed groups before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.joins import (
    ADAPTIVE_SHUFFLE,
    Keys,
    ShuffleSpec,
    skew_join,
    can_broadcast,
    to_key_list,
)
from matinee.session import (
    hashed_rows_per_task,
    estimate_hash_tasks,
    rows_per_task,
    shuffle_partitions,
)
from matinee.sources.scratch import materialize

# Approximate number of rows sampled per task when estimating the task count.
PROBES_PER_TASK = 128


def _select_row_per_key(
    df: DataFrame, keys: Keys, order_by: str, agg_fn: Callable[..., Column]
) -> DataFrame:
    keys = to_key_list(keys)
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def plan_partitioning(df: DataFrame, key: str, num_tasks: int) -> ShuffleSpec:
    """Build a ``ShuffleSpec`` with ``num_tasks`` for ``df``, or any subset, on an integer key.

    Rows are sampled by position, so a heavily duplicated row is also detected as a hot key.
    """
    if not num_tasks:
        return ADAPTIVE_SHUFFLE
    long_key = F.col(key).cast("long")
    indexed_df = df.select(
        long_key.alias(key), F.monotonically_increasing_id().alias("_position")
    )
    _, hot_key_hashes = _estimate_tasks_and_hot_keys(indexed_df, [key])
    return ShuffleSpec(
        num_tasks, F.xxhash64(long_key).isin(hot_key_hashes) if hot_key_hashes else None
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Keys,
    *aggregates: Column,
    spread: ShuffleSpec = ADAPTIVE_SHUFFLE,
) -> DataFrame:
    """Compute ``aggregates`` per key.

    If ``spread`` sets a task count, the result is materialized so that the aggregation's hash
    tables never share a task with the caller's joins.
    """
    keys = to_key_list(keys)
    aggregated_df = spread.dealt(df, keys).groupBy(*keys).agg(*aggregates)
    if spread.hot is not None:
        aggregated_df = aggregated_df.unionByName(
            df.filter(spread.hot).groupBy(*keys).agg(*aggregates)
        )
    return spread.written(aggregated_df) if spread.tasks else aggregated_df


def min_per_key_with_ties(
    df: DataFrame, keys: Keys, value_col: str, *, spread: ShuffleSpec = ADAPTIVE_SHUFFLE
) -> DataFrame:
    """Return all rows with the minimum ``value_col`` for their key, ignoring nulls."""
    keys = to_key_list(keys)
    min_df = aggregate_by_key(
        df, keys, F.min(value_col).alias(value_col), spread=spread
    )
    return skew_join(df, min_df, [*keys, value_col], "inner", spread=spread)


def top_k_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with the row number in ``place``.

    For ``k`` up to spark.sql.optimizer.windowGroupLimitThreshold, Spark limits each input
    partition to ``k`` rows per key before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order, ranked in ``place``, without a full sort."""
    entry = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*df.columns).alias("row")
    )
    top_k_df = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.array_sort(F.collect_list(entry)).alias("all"))
    )
    ranked_df = top_k_df.select(F.posexplode("all").alias("index", "entry"))
    return ranked_df.select((F.col("index") + 1).alias("place"), "entry.row.*")


def count_distinct_per_key(
    df: DataFrame, batch: DataFrame, keys: Keys, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact distinct count of ``value_col`` per key as ``output_col``.

    Covers at least the keys in ``batch``, except null keys and keys with no rows. A broadcastable
    batch filters the input during the scan; joining a larger one would cost more than counting
    all keys. The input is shuffled once, with a task count that scales with its size, and hot
    keys are salted by ``value_col``. The counts are materialized so that their hash tables never
    share a task with the caller's joins.
    """
    keys = to_key_list(keys)
    pairs = df.select(*keys, value_col).dropna(subset=keys)
    if can_broadcast(batch):
        pairs = pairs.join(batch.select(*keys), keys, "left_semi")
    num_tasks, hot_key_hashes = (
        (0, []) if can_broadcast(df) else _estimate_tasks_and_hot_keys(pairs, keys)
    )
    distinct_count = F.countDistinct(value_col).alias(output_col)
    if not (num_tasks and hot_key_hashes):
        partitioned_df = pairs.repartition(num_tasks, *keys) if num_tasks else pairs
        return ShuffleSpec(num_tasks).written(
            partitioned_df.groupBy(*keys).agg(distinct_count)
        )
    salt = F.when(
        F.xxhash64(*keys).isin(hot_key_hashes),
        F.pmod(F.xxhash64(value_col), F.lit(num_tasks)),
    )
    partitioned_df = pairs.withColumn("_lane", salt).repartition(
        num_tasks, *keys, "_lane"
    )
    counts = ShuffleSpec(num_tasks).written(
        partitioned_df.groupBy(*keys, "_lane").agg(distinct_count)
    )
    is_unsalted = F.col("_lane").isNull()
    hot_key_counts = materialize(
        counts.filter(~is_unsalted)
        .groupBy(*keys)
        .agg(F.sum(output_col).alias(output_col))
    )
    return counts.filter(is_unsalted).drop("_lane").unionByName(hot_key_counts)


def _estimate_tasks_and_hot_keys(
    df: DataFrame, keys: list[str]
) -> tuple[int, list[int]]:
    """Return the estimated task count and the hashes of keys that would fill over half a task."""
    task_capacity = hashed_rows_per_task(df.sparkSession)
    sample_interval = max(1, task_capacity // PROBES_PER_TASK)
    sample_df = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(sample_interval)) == 0)
    key_counts = sample_df.groupBy(F.xxhash64(*keys).alias("key")).agg(
        (F.count("*") * sample_interval).alias("n")
    )
    hot_key = F.when(2 * F.col("n") > task_capacity, F.col("key"))
    total_rows, hot_key_hashes = key_counts.agg(
        F.sum("n"), F.collect_list(hot_key)
    ).first()
    return estimate_hash_tasks(df.sparkSession, total_rows or 0), hot_key_hashes


def get_max_group_size(df: DataFrame, keys: Keys) -> int:
    """Return the row count of the most frequent key, or 0 if ``df`` is empty."""
    return df.groupBy(*to_key_list(keys)).count().agg(F.max("count")).first()[0] or 0


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbered from 1 in ``index_col``.

    A row with more copies than one task should produce is first split into chunks, which are
    repartitioned.
    """
    spark = df.sparkSession
    chunk_size = rows_per_task(spark)
    single_chunk_df = df.filter(F.col(count_col) <= chunk_size).withColumn(
        "_from", F.lit(1).cast("long")
    )
    multi_chunk_df = (
        df.filter(F.col(count_col) > chunk_size)
        .withColumn(
            "_from",
            F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(chunk_size))),
        )
        .repartition(shuffle_partitions(spark), *df.columns, "_from")
    )
    indices = F.sequence(
        "_from", F.least(F.col("_from") + (chunk_size - 1), F.col(count_col))
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(index_col, F.explode(indices))
        .drop("_from")
    )
