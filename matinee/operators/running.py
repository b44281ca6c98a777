"""Running totals, previous values and as-of joins over groups of any size.

A regular window sorts each group in a single task. Here, oversized groups are split into slices
along their sort order. Each slice is its own window partition, and the carry-over from preceding
slices is computed from a summary with one row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.joins import Keys, to_key_list
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize

SAMPLES_PER_SLICE = 16

# Maximum number of slice boundaries to broadcast. Larger inputs get larger slices instead.
MAX_CUTS = 1 << 17

# An index page holds fewer than 2 ** PAGE_BITS slice boundaries.
PAGE_BITS = 6

Measures = Mapping[str, Column]


def _sample_rows(
    df: DataFrame, columns: list[str], rows_per_slice: int
) -> tuple[DataFrame, int]:
    """Return a deterministic sample for sizing groups, and the number of samples per slice."""
    sample_interval = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    sample_df = df.select(*columns).filter(
        F.pmod(F.xxhash64(*columns), F.lit(sample_interval)) == 0
    )
    return sample_df, rows_per_slice // sample_interval


def estimate_slice_count(df: DataFrame, keys: Keys, order_by: Keys) -> int:
    """Estimate the total number of slices needed for oversized groups; 0 if there are none.

    ``keys`` and ``order_by`` together must uniquely identify a row.
    """
    keys = to_key_list(keys)
    sample_df, samples_per_slice = _sample_rows(
        df, keys + to_key_list(order_by), rows_per_task(df.sparkSession)
    )
    oversized_groups = (
        sample_df.groupBy(*keys).count().filter(F.col("count") > samples_per_slice)
    )
    return math.ceil(
        (oversized_groups.agg(F.sum("count")).first()[0] or 0) / samples_per_slice
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: list[str], order_by: list[str], slices: int
) -> DataFrame:
    """Return up to ``MAX_CUTS`` boundaries: slice ``number`` of ``_group`` starts at ``cut``."""
    rows_per_slice = rows_per_task(df.sparkSession) * math.ceil(2 * slices / MAX_CUTS)
    sample_df, samples_per_slice = _sample_rows(df, keys + order_by, rows_per_slice)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    return materialize(
        sample_df.select(F.struct(*keys), F.struct(*order_by), rank)
        .toDF("_group", "cut", "rank")
        .filter(f"rank > 0 AND rank % {samples_per_slice} = 0")
        .selectExpr("_group", "cut", f"rank div {samples_per_slice} AS number")
        .orderBy("number")
        .limit(min(slices, MAX_CUTS))
    )


def _with_slice(
    df: DataFrame, keys: list[str], order_by: list[str], slices: int
) -> DataFrame:
    """Add ``_group``, ``_is_cut`` (whether the group is split) and ``_slice``.

    Slice numbers increase with the sort order. They are looked up in a multi-level index, coarse
    boundaries first, so each row searches one small page per level instead of every boundary.
    """
    boundaries = _compute_slice_boundaries(df, keys, order_by, slices)
    step_sizes = F.lit([1 << bit for bit in reversed(range(PAGE_BITS))])

    def binary_search_step(position: Column, step: Column) -> Column:
        reached_boundary = F.get("_page", position + step - 1) <= F.struct(*order_by)
        return F.when(reached_boundary, position + step).otherwise(position)

    page_position = F.when(
        F.isnotnull("_page"), F.aggregate(step_sizes, F.lit(0), binary_search_step)
    ).otherwise(0)
    sliced_df = df.withColumns({"_group": F.struct(*keys), "_slice": F.lit(0)})
    for shift in reversed(range(0, min(slices, MAX_CUTS).bit_length(), PAGE_BITS)):
        offset = F.col("number") % (1 << (shift + PAGE_BITS))
        pages = (
            boundaries.filter((offset > 0) & (offset % (1 << shift) == 0))
            .groupBy("_group", (F.col("number") - offset).alias("_slice"))
            .agg(F.sort_array(F.collect_list("cut")).alias("_page"))
        )
        sliced_df = sliced_df.join(F.broadcast(pages), ["_group", "_slice"], "left")
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") + page_position * (1 << shift)
        ).drop("_page")
    split_groups = boundaries.select("_group", F.lit(True).alias("_is_cut")).distinct()
    return sliced_df.join(F.broadcast(split_groups), "_group", "left")


def _build_running_aggregates(
    partition_by: list[str],
    order_by: list[str],
    sums: Measures,
    lasts: Measures,
    maxima: Measures,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: coalesce_zero(F.sum(value).over(window))
            for name, value in sums.items()
        },
        **{
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in lasts.items()
        },
        **{name: F.max(value).over(window) for name, value in maxima.items()},
    }


def with_running_aggregates(
    df: DataFrame,
    keys: Keys,
    order_by: Keys,
    *,
    sums: Measures | None = None,
    lasts: Measures | None = None,
    maxima: Measures | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Each entry in ``sums`` adds the sum of its expression over those rows, or 0 if there are
    none. Each entry in ``lasts`` adds the last non-null value, and each entry in ``maxima`` the
    maximum. ``order_by`` is ascending with nulls first and must have no ties within a key.
    Pass ``slices`` when ``estimate_slice_count`` can be computed from a DataFrame that is
    cheaper to read.
    """
    keys, order_by = to_key_list(keys), to_key_list(order_by)
    sums, lasts, maxima = measures = sums or {}, lasts or {}, maxima or {}
    if slices is None:
        slices = estimate_slice_count(df, keys, order_by)
    if not slices:
        return df.withColumns(_build_running_aggregates(keys, order_by, *measures))

    sliced_df = _with_slice(materialize(df), keys, order_by, slices)
    slice_summaries = (
        sliced_df.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(
                    name
                )
                for name, value in lasts.items()
            ),
        )
    )
    carryover_exprs = _build_running_aggregates(
        ["_group"],
        ["_slice"],
        *({name: F.col(name) for name in exprs} for exprs in measures),
    )
    carryover = F.struct(
        *(value.alias(name) for name, value in carryover_exprs.items())
    )
    # There are at most two summaries per boundary, so MAX_CUTS also bounds this broadcast.
    carryover_df = F.broadcast(
        slice_summaries.select("_group", "_slice", carryover.alias("_carried"))
    )
    return (
        sliced_df.withColumns(
            _build_running_aggregates([*keys, "_slice"], order_by, *measures)
        )
        .join(carryover_df, ["_group", "_slice"], "left")
        .select(
            *df.columns,
            *(
                (F.col(name) + coalesce_zero(f"_carried.{name}")).alias(name)
                for name in sums
            ),
            *(F.coalesce(name, f"_carried.{name}").alias(name) for name in lasts),
            *(F.greatest(name, f"_carried.{name}").alias(name) for name in maxima),
        )
    )


def with_block(df: DataFrame, keys: Keys, order_by: Keys, block_size: int) -> DataFrame:
    """Add ``block``: 0 for the first ``block_size`` rows of each key, 1 for the next, and so on."""
    indexed_df = with_running_aggregates(
        df, keys, order_by, sums={"_earlier": F.lit(1)}
    )
    return indexed_df.withColumn("block", F.expr(f"_earlier div {block_size:d}")).drop(
        "_earlier"
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, on: Keys, time_col: str, row_id: Keys
) -> DataFrame:
    """Join each row to the latest version of its key at or before its ``time_col``.

    The version columns are null if there is no match. A version with a null ``time_col`` is
    effective from the start. A key must have at most one version per time, and ``row_id`` must
    uniquely identify rows within a key.
    """
    on, row_id = to_key_list(on), to_key_list(row_id)
    value_cols = [name for name in versions.columns if name not in (*on, time_col)]
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        versions.select(
            *on,
            time_col,
            F.lit(False).alias("_is_row"),
            F.struct(*value_cols).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    forward_filled_df = with_running_aggregates(
        timeline,
        on,
        [time_col, "_is_row", *row_id],
        lasts={"_current": F.col("_version")},
    )
    return forward_filled_df.filter("_is_row").select(*df.columns, "_current.*")
