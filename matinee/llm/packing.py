"""Best-fit-decreasing packing of pieces into sequences, planned from their length histogram.

Pieces of equal length are interchangeable, as are identically filled sequences. Best fit can
therefore assign pieces in bulk and produce the same packing as assigning them one at a time.
Each length splits at most one group of sequences into three, and a group that takes as many
pieces as fit at least halves its remaining capacity. This bounds the plan at roughly
``2 * capacity * log2(capacity)`` runs, regardless of the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.session import shuffle_partitions
from matinee.sources.scratch import materialize

MAX_CAPACITY = 1 << 17

_SALT_BUCKETS_PER_TASK = 8


class Run(NamedTuple):
    """``count`` equal-length pieces from ``first_rank`` on, assigned to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan a best-fit-decreasing packing from the number of pieces of each length."""
    # Groups of consecutive sequences, as (remaining capacity, first sequence id, sequence count).
    groups = [(capacity, 0, sum(histogram.values()))]
    runs = []
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            remaining, first_sequence, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(remaining // length, num_pieces - rank)
            num_filled = min(num_sequences, (num_pieces - rank) // per_sequence)
            runs.append(
                Run(
                    length,
                    rank,
                    num_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - remaining,
                )
            )
            rank += num_filled * per_sequence
            insort(
                groups, (remaining - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    groups,
                    (
                        remaining,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return runs


def pack_pieces(
    pieces: DataFrame, capacity: int, *, copies_by: Sequence[str] = ()
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those names are overwritten and all others are preserved. Duplicate rows
    each get their own slot; the order among equal-length pieces is arbitrary. A row whose length
    is null or outside 1 to ``capacity`` is not packed and gets null in both columns. Empty input
    returns an empty DataFrame.

    With ``copies_by``, equal-length rows that match on those columns are also numbered from 0 in
    ``copy``. They are ranked in the same window partition, which is fine for the small number of
    copies that a mix produces.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(
            f"The capacity must lie between 1 and {MAX_CAPACITY}, not {capacity}"
        )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    # Materialize so that row ids stay stable across downstream task retries.
    staged = materialize(
        pieces.select(
            length.cast("long").alias("length"),
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("piece"),
            *([F.struct(*copies_by).alias("original")] if copies_by else []),
        )
    )
    histogram = dict(staged.groupBy("length").count().collect())
    runs = plan_best_fit(
        {size: count for size, count in histogram.items() if size}, capacity
    )
    schema = pa.schema([("run", pa.struct((name, pa.int64()) for name in Run._fields))])
    plan = pieces.sparkSession.createDataFrame(
        pa.table({"run": list(map(tuple, runs))}, schema)
    )

    run = F.col("run")
    index_in_run = F.col("rank") - run.first_rank
    join_condition = (
        (F.col("length") == run.length)
        & (index_in_run >= 0)
        & (index_in_run < run["count"])
    )
    sequence_id = run.first_sequence + F.call_function(
        "div", index_in_run, run.per_sequence
    )
    offset = run.first_offset + index_in_run % run.per_sequence * run.length
    packed_piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    if copies_by:
        packed_piece = packed_piece.withField("copy", F.col("copy"))
    ranked = _rank_within_length(staged, histogram, "original" if copies_by else "row")
    ranked = ranked.join(F.broadcast(plan), join_condition, "left")
    return ranked.select(packed_piece.alias("piece")).select("piece.*")


def _rank_within_length(
    staged: DataFrame, histogram: Mapping[int, int], order_col: str
) -> DataFrame:
    """Add each row's ``rank`` within its length and ``copy`` index among ties on ``order_col``.

    To avoid skew, each length is salted into buckets that are ranked independently. The bucket
    count scales with the length's share of rows or of tokens, whichever is larger, because
    full-length pieces in particular hold far more token ids than their row count suggests.
    """
    total_rows = sum(histogram.values())
    total_tokens = sum(size * n for size, n in histogram.items())
    target_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(staged.sparkSession)
    buckets_by_length = [1] * (max(histogram, default=0) + 1)
    for size, count in histogram.items():
        buckets_by_length[size] = math.ceil(
            target_buckets * count * max(1 / total_rows, size / max(total_tokens, 1))
        )
    num_buckets = F.get(
        F.from_json(F.lit(str(buckets_by_length)), "array<bigint>"),
        F.col("length").cast("int"),
    )
    salted = staged.withColumn("lane", F.pmod(F.xxhash64(order_col), num_buckets))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().withColumn("ahead", preceding_rows)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(order_col)
    row_number = F.row_number().over(bucket_window)
    rank_columns = {
        "rank": F.col("ahead") + row_number - 1,
        "copy": row_number - F.rank().over(bucket_window),
    }
    return salted.join(bucket_offsets, ["length", "lane"]).withColumns(rank_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into concatenated ``ids`` and ``pieces`` metadata."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.filter(F.isnotnull("sequence_id")).groupBy("sequence_id")
    return sequences.agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
