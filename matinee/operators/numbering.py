"""Consecutive ids in a given sort order, without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import is_true
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize

# monotonically_increasing_id stores the position within a partition in its lower 33 bits and the
# partition id in the upper bits.
_POSITION_BITS = 33


def highest_id(df: DataFrame, id_col: str) -> Column:
    """Return the highest id in use as a scalar subquery, or 0 for an empty table."""
    return coalesce_zero(df.agg(F.max(id_col)).scalar())


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    after: Column | int = 0,
    where: Column | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive numbers from ``after + 1``, sorted by ``order_by``.

    The order must have no ties. With ``where``, only matching rows are numbered; others get null.

    The rows are range-partitioned, sorted and materialized with their position in the partition,
    so the numbers are stable across task retries and the result is cheap to reuse. Only one count
    per partition is collected, and none if ``at_most``, an upper bound on the row count, shows
    that a single partition is enough.
    """
    is_single_partition = at_most is not None and at_most <= rows_per_task(
        df.sparkSession
    )
    flagged_df = df.withColumn(
        "_skip", F.lit(False) if where is None else ~is_true(where)
    )
    indexed_df = materialize(
        (
            flagged_df.repartition(1)
            if is_single_partition
            else flagged_df.repartitionByRange(*order_by)
        )
        .sortWithinPartitions("_skip", *order_by)
        .withColumns({"_spot": F.monotonically_increasing_id(), "_after": F.lit(after)})
    )
    should_number = ~F.col("_skip")
    partition_id = F.shiftright("_spot", _POSITION_BITS).cast("int")
    position = F.col("_spot").bitwiseAND((1 << _POSITION_BITS) - 1)

    partition_sizes = (
        {}
        if is_single_partition
        else dict(
            indexed_df.filter(should_number).groupBy(partition_id).count().collect()
        )
    )
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = list(accumulate(preceding_sizes, initial=1))
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    row_number = F.when(should_number, F.col("_after") + offset + position)
    return indexed_df.withColumn(output_col, row_number).drop(
        "_skip", "_spot", "_after"
    )
