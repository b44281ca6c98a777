"""Incremental table writes whose cost scales with the size of the change.

An append adds one directory. Tables that receive updates are range-partitioned by key, within each
month if partitioned by month, and a change rewrites only the affected partitions. A partition that
has grown to twice the target size is split when it is rewritten.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matinee.functions.ranges import range_bucket_index
from matinee.session import rows_per_partition
from matinee.sources.buckets import repartition_by_bucket, write_buckets
from matinee.sources.layout import Part, StoredTable
from matinee.sources.schemas import RANGE_KEYS
from matinee.sources.scratch import NO_SUCCESS_MARKER_OPTIONS

MONTH, RANGE = "month", "range"
UNDATED_MONTH = "undated"
MIN_RANGE_KEY = -(1 << 63)

# Approximate number of keys sampled per output partition when splitting an oversized partition.
SAMPLES_PER_PARTITION = 1024

# Columns that get per-part min/max stats, in addition to the id columns.
MIN_MAX_STATS_COLUMNS = {("seq", "bigint"), ("release", "bigint"), ("cause", "string")}

PartitionBoundary = tuple[str, int]


def month_partition_value(date: Column | str) -> Column:
    """Return the month partition value for a date, such as 2018-12."""
    first_day = F.trunc(date, "month").cast("string")
    return F.coalesce(F.left(first_day, F.length(first_day) - 3), F.lit(UNDATED_MONTH))


def get_partition_columns(table: StoredTable) -> list[str]:
    """Return the columns that determine which partition a row belongs to."""
    return [name for name in (table.month_of, RANGE_KEYS.get(table.name)) if name]


def append_batch(
    table: StoredTable, df: DataFrame, root: str, path: str
) -> StoredTable:
    """Append rows under ``path``, collecting stats on write, and return the updated table."""
    if table.month_of:
        return write_partitions(table, df, root, path)
    return _append_parts(table, [_write_part(table, df, root, path)])


def write_partitions(
    table: StoredTable,
    df: DataFrame,
    root: str,
    path: str,
    max_rows: int = 0,
    replaced_parts: Sequence[Part] = (),
) -> StoredTable:
    """Write rows to their partitions in place of ``replaced_parts`` and return the updated table.

    ``max_rows`` is an upper bound on the rows that any one partition receives. The data is sampled
    for split points only if this bound exceeds the split threshold.
    """
    boundaries = _get_boundaries(table)
    table = table.without(replaced_parts)
    boundaries = sorted(
        {*boundaries, *_compute_split_boundaries(table, df, boundaries, max_rows)}
    )
    if not boundaries and not table.month_of:
        return _append_parts(
            table, [replace(_write_part(table, df, root, path), start=MIN_RANGE_KEY)]
        )
    partition_by = [MONTH, RANGE] if table.month_of else [RANGE]
    assigned_df = _assign_partitions(table, df, boundaries).select(
        *df.columns, *partition_by
    )
    # Rebalance to write few files per partition while splitting any that are too large for a task.
    rebalanced_df = assigned_df.hint("rebalance", *partition_by)
    output_df = (
        repartition_by_bucket(assigned_df, table.buckets, partition_by)
        if table.buckets
        else rebalanced_df
    )
    _write_parquet(table, output_df, f"{root}/{path}", partition_by)

    written_df = df.sparkSession.read.schema(assigned_df.schema).parquet(
        f"{root}/{path}"
    )
    parts = []
    for *values, stats in sorted(
        written_df.groupBy(*partition_by).agg(_part_stats_expr(df)).collect()
    ):
        subdir = "/".join(
            f"{name}={value}" for name, value in zip(partition_by, values)
        )
        month, start = _resolve_partition(
            boundaries, values[0] if table.month_of else "", values[-1]
        )
        parts.append(
            Part(f"{path}/{subdir}", **json.loads(stats), month=month, start=start)
        )
    return _append_parts(table, parts)


def find_affected_parts(
    table: StoredTable, changes_df: DataFrame
) -> tuple[StoredTable, int] | None:
    """Return the parts to rewrite for a change, and an upper bound on the rows per partition.

    ``changes_df`` holds the added and removed rows and must include the columns from
    ``get_partition_columns``. Return None if it is empty.
    """
    key = RANGE_KEYS[table.name]
    boundaries = _get_boundaries(table)
    by_partition = _assign_partitions(table, changes_df, boundaries).groupBy(
        MONTH, RANGE
    )
    stats = by_partition.agg(F.count("*"), F.min(key), F.max(key)).collect()
    if not stats:
        return None
    row_counts = Counter(
        {
            _resolve_partition(boundaries, month, range_index): count
            for month, range_index, count, *_ in stats
        }
    )
    key_ranges = [(low, high) for *_, low, high in stats if low is not None]
    batches = table.only(
        lambda part: part.start is None
        and any(part.may_hold(key, *bounds) for bounds in key_ranges)
    )
    partitions = [
        part for part in table.parts if (part.month, part.start) in row_counts
    ]
    for part in partitions:
        row_counts[part.month, part.start] += part.rows
    max_rows = max(row_counts.values()) + batches.row_count(changes_df.sparkSession)
    return _append_parts(batches, partitions), max_rows


def _append_parts(table: StoredTable, parts: list[Part]) -> StoredTable:
    parts = [part for part in parts if part.rows]
    return replace(table, parts=table.parts + parts) if parts else table


def _get_boundaries(table: StoredTable) -> list[PartitionBoundary]:
    return sorted(
        {
            (p.month, p.start)
            for p in table.parts
            if p.start not in (None, MIN_RANGE_KEY)
        }
    )


def _resolve_partition(
    boundaries: list[PartitionBoundary], month: str, range_index: int
) -> PartitionBoundary:
    return (
        boundaries[range_index - 1]
        if range_index and boundaries[range_index - 1][0] == month
        else (month, MIN_RANGE_KEY)
    )


def _assign_partitions(
    table: StoredTable, df: DataFrame, boundaries: list[PartitionBoundary]
) -> DataFrame:
    """Add each row's month and range index (the number of ``boundaries`` at or before the row)."""
    key = F.col(RANGE_KEYS[table.name])
    if not table.month_of:
        return df.withColumns(
            {
                MONTH: F.lit(""),
                RANGE: range_bucket_index(key, [k for _, k in boundaries]),
            }
        )
    range_index = range_bucket_index(
        F.struct(MONTH, key.alias("start")),
        [{MONTH: month, "start": start} for month, start in boundaries],
        f"struct<{MONTH}: string, start: bigint>",
    )
    return df.withColumn(MONTH, month_partition_value(table.month_of)).withColumn(
        RANGE, range_index
    )


def _compute_split_boundaries(
    table: StoredTable,
    df: DataFrame,
    boundaries: list[PartitionBoundary],
    max_rows: int,
) -> list[PartitionBoundary]:
    """Return boundaries that split oversized partitions, skipping any with existing parts."""
    total_rows = max_rows + sum(part.rows or 0 for part in table.parts)
    target_rows = rows_per_partition(df.sparkSession, total_rows) * (table.buckets or 1)
    if table.name not in RANGE_KEYS or max_rows <= 2 * target_rows:
        return []
    key = RANGE_KEYS[table.name]
    num_quantiles = 4 * math.ceil(max_rows / target_rows)
    probabilities = F.from_json(
        F.lit(str([i / num_quantiles for i in range(num_quantiles)])), "array<double>"
    )
    samples_per_split = min(target_rows, SAMPLES_PER_PARTITION)
    oversized_df = (
        _assign_partitions(
            table,
            df.select(get_partition_columns(table)).sample(
                samples_per_split / target_rows, seed=0
            ),
            boundaries,
        )
        .groupBy(MONTH, RANGE)
        .agg(
            F.ceil(F.count("*") / samples_per_split).alias("pieces"),
            F.min(key),
            F.max(key),
            F.percentile_approx(key, probabilities, 4 * num_quantiles),
        )
        .filter("pieces > 2")
    )
    existing_partitions = {(part.month, part.start) for part in table.parts}
    return [
        (month, split_key)
        for month, range_index, num_splits, low, high, quantiles in oversized_df.collect()
        if quantiles
        and _resolve_partition(boundaries, month, range_index)
        not in existing_partitions
        for split_key in (
            quantiles[i * num_quantiles // num_splits] for i in range(1, num_splits)
        )
        if low < split_key <= high
    ]


def _part_stats_expr(df: DataFrame) -> Column:
    """Build an aggregate expression that returns a part's ``rows`` and ``bounds`` as JSON."""
    bounds_sql = ", ".join(
        f"'{name}', array(min(`{name}`), max(`{name}`))"
        for name, dtype in df.dtypes
        if (name, dtype) in MIN_MAX_STATS_COLUMNS
        or (dtype == "bigint" and name.endswith("_id") and name.isidentifier())
    )
    return F.expr(
        f"to_json(named_struct('rows', count(*), 'bounds', named_struct({bounds_sql})))"
    )


def _write_part(table: StoredTable, df: DataFrame, root: str, path: str) -> Part:
    output_df = repartition_by_bucket(df, table.buckets, []) if table.buckets else df
    observation = Observation()
    _write_parquet(
        table,
        output_df.observe(observation, _part_stats_expr(df).alias("part")),
        f"{root}/{path}",
        [],
    )
    return Part(path, **json.loads(observation.get["part"]))


def _write_parquet(
    table: StoredTable, df: DataFrame, path: str, partition_by: list[str]
) -> None:
    if table.buckets:
        write_buckets(df, path, table.buckets, partition_by)
    else:
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=partition_by or None
        )
