"""Expressions for assigning values to range buckets."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of boundaries to inline as nested comparisons, which Spark codegen can compile.
MAX_INLINE_BOUNDARIES = 63


def range_bucket_index(
    value: Column, boundaries: Sequence, data_type: str = "bigint"
) -> Column:
    """Return the number of ``boundaries`` that are less than or equal to ``value``.

    Uses binary search, so the boundaries must be ascending; ``data_type`` is their SQL type.
    Long boundary lists are stored in a single literal to keep the query plan small.
    """
    if not boundaries:
        return F.lit(0)
    if data_type == "bigint" and len(boundaries) <= MAX_INLINE_BOUNDARIES:
        return _inline_binary_search(value, boundaries, 0)
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), f"array<{data_type}>")

    def advance_index(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, idx + step - 1) <= value, idx + step
        ).otherwise(idx)

    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), advance_index)


def _inline_binary_search(
    value: Column, boundaries: Sequence[int], offset: int
) -> Column | int:
    if not boundaries:
        return offset
    mid = len(boundaries) // 2
    upper_branch = _inline_binary_search(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value >= boundaries[mid], upper_branch).otherwise(
        _inline_binary_search(value, boundaries[:mid], offset)
    )
