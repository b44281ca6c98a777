"""Ranked lexical search: BM25 in integer arithmetic, with exact results from ball trees.

A score is the inner product of a query's term weights and a document's term impacts. Documents are
never shuffled. For each block of queries, one pass reduces them to the counts of that block's
terms, from which Spark aggregates corpus-wide statistics. Each task then builds and searches ball
trees over its own partition, and only its top k results per query are shuffled.

Given N documents with at least one term, L terms in total and a term's document frequency df::

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    m      = 100 - b + (b * length * N) div L
    impact = (10^9 * tf) div (1000 * tf + k1 * m)

where b is in hundredths and k1 in tenths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.balltree import (
    LEAF_ROWS,
    BallTreeNode,
    QueryBatch,
    SparseMatrix,
    search,
)
from matinee.llm.corpus import limit_arrow_batch_size, to_utf8_bytes, iter_word_blocks
from matinee.operators.groups import top_k_per_key
from matinee.operators.running import with_running_aggregates
from matinee.sources.scratch import (
    materialize_with_metrics,
    scratch_scope,
    stage,
    new_application_temp_path,
)

# Terms are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_TERM_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_QUERY_BATCH_SIZE = 1024
_MATCH_SCHEMA = "query_id long, doc_id long, score long"
_RANKED_SCHEMA = "query_id long, rank int, doc_id long, score long"

# Bytes counted towards the block size for each of a query's k results, in addition to its text.
_BYTES_PER_RESULT = 16


class ScoringParams(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_hundredths: int = 25


class _SearchConfig(NamedTuple):
    k: int
    scoring: ScoringParams
    tree_entries: int
    leaf_rows: int


def term_counts(data: bytes) -> Counter[bytes]:
    """Count the occurrences of each term in a complete UTF-8 text."""
    counts = Counter()
    for block in iter_word_blocks(data.translate(_TERM_TRANSLATION_TABLE)):
        counts.update(block.split())
    return counts


def rank_documents(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    scoring: ScoringParams = ScoringParams(),
    *,
    block_bytes: int = 1 << 23,
    tree_entries: int = 1 << 19,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` has ``query_id`` and ``text``, and ``docs`` has ``doc_id`` and ``text``. Every
    occurrence of a term in a query counts. Only positive scores are returned, and ties go to the
    smaller id. Null and empty texts have no terms and produce no rows, as does an empty table.

    Queries are deduplicated by id, keeping the minimum text; null is treated as a regular id. Every
    row of ``docs`` is a document. One with a null id counts in the statistics but is never returned.

    A block holds ``block_bytes`` of queries, plus at most one more query, which bounds the data
    collected and sent to the tasks. A tree holds about ``tree_entries`` term counts. None of the
    size parameters affects the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = docs.sparkSession
    plan = _SearchConfig(k, scoring, tree_entries, leaf_rows)
    result_paths = []
    with scratch_scope(spark):
        for block in _split_query_blocks(queries, block_bytes, k):
            with scratch_scope(spark):
                candidates = _search_block(block.collect(), docs, plan)
                top_k = top_k_per_key(
                    candidates, "query_id", [F.desc("score"), "doc_id"], k
                )
                result_paths.append(new_application_temp_path(spark))
                top_k.withColumnRenamed("place", "rank").write.parquet(result_paths[-1])
    return spark.read.schema(_RANKED_SCHEMA).parquet(*result_paths)


def _split_query_blocks(
    queries: DataFrame, block_bytes: int, k: int
) -> list[DataFrame]:
    deduplicated = queries.groupBy(F.col("query_id").cast("long").alias("query_id"))
    deduplicated = deduplicated.agg(
        F.min(to_utf8_bytes("text")).alias("text")
    ).withColumn("all", F.lit(0))
    query_bytes = F.length("text") + _BYTES_PER_RESULT * k
    with_offsets = with_running_aggregates(
        deduplicated, "all", "query_id", sums={"ahead": query_bytes}
    )
    staged = stage(with_offsets, F.expr(f"ahead div {block_bytes:d}"))
    return [block.select("query_id", "text") for block in staged.values()]


def _search_block(
    block: list[tuple], docs: DataFrame, plan: _SearchConfig
) -> DataFrame:
    """Return each partition's top documents for a block of ``(query_id, text)`` rows."""
    term_ids: dict[bytes, int] = {}
    query_terms = [
        (row, term_ids.setdefault(term, len(term_ids)), tf)
        for row, (_, text) in enumerate(block)
        for term, tf in term_counts(bytes(text)).items()
    ]
    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    doc_terms = texts.mapInArrow(
        partial(_count_terms, term_ids),
        "doc_id long, length long, terms array<int>, tfs array<int>",
    )
    doc_terms, num_docs, total_length = materialize_with_metrics(
        doc_terms, F.count_if(F.col("length") > 0), F.sum("length")
    )
    weights = np.zeros(len(term_ids), np.int64)
    for term, doc_freq in (
        doc_terms.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        weights[term] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )

    rows, terms, tfs = np.array(query_terms, np.int64).reshape(-1, 3).T
    query_weights = SparseMatrix(rows, terms, tfs * weights[terms]).where(
        weights[terms] > 0
    )
    query_ids = pa.array([query_id for query_id, _ in block], pa.int64())
    search_fn = partial(
        _search_partition,
        query_ids,
        query_weights,
        len(term_ids),
        num_docs,
        total_length,
        plan,
    )
    return doc_terms.filter("isnotnull(doc_id) AND size(terms) > 0").mapInArrow(
        search_fn, _MATCH_SCHEMA
    )


def _count_terms(
    numbers: dict[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, tfs = [], [], []
        for text in batch["text"]:
            counts = term_counts(text.as_py())
            matched_terms = counts.keys() & numbers.keys()
            lengths.append(counts.total())
            terms.append(list(map(numbers.get, matched_terms)))
            tfs.append(list(map(counts.get, matched_terms)))
        list_arrays = (
            pa.array(values, pa.list_(pa.int32())) for values in (terms, tfs)
        )
        columns = [batch["doc_id"], pa.array(lengths, pa.int64()), *list_arrays]
        yield pa.record_batch(columns, ["doc_id", "length", "terms", "tfs"])


def _search_partition(
    ids: pa.Array,
    asked: SparseMatrix,
    vocabulary: int,
    documents: int,
    length: int,
    plan: _SearchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top k per query. Each tree's matches raise the score thresholds for the next."""
    query_batches = []
    for start in range(0, len(ids), _QUERY_BATCH_SIZE):
        weights = asked.where(
            slice(*np.searchsorted(asked.row, [start, start + _QUERY_BATCH_SIZE]))
        )
        batch_size = min(_QUERY_BATCH_SIZE, len(ids) - start)
        query_batches.append(
            QueryBatch(weights._replace(row=weights.row - start), batch_size, plan.k)
        )
    for doc_batch in _rebatch_by_entries(batches, plan.tree_entries):
        impacts = _compute_impacts(doc_batch, documents, length, plan.scoring)
        tree = BallTreeNode(
            impacts,
            doc_batch["doc_id"].to_numpy(),
            np.arange(vocabulary),
            plan.leaf_rows,
        )
        for query_batch in query_batches:
            search(tree, query_batch)
    for batch_idx, query_batch in enumerate(query_batches):
        is_match = query_batch.scores > 0
        query_ids = ids.take(np.nonzero(is_match)[0] + batch_idx * _QUERY_BATCH_SIZE)
        columns = [query_ids, query_batch.ids[is_match], query_batch.scores[is_match]]
        yield pa.record_batch(columns, ["query_id", "doc_id", "score"])


def _rebatch_by_entries(
    batches: Iterator[pa.RecordBatch], target_entries: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row that brings it to ``target_entries`` term counts."""
    buffered, remaining = [], target_entries
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = np.cumsum(batch["terms"].value_lengths().to_numpy())
            end = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, batch.num_rows
            )
            buffered.append(batch[:end])
            batch = batch[end:]
            remaining = remaining - cumulative_sizes[end - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], target_entries
    if buffered:
        yield pa.concat_batches(buffered)


def _compute_impacts(
    batch: pa.RecordBatch, documents: int, length: int, scoring: ScoringParams
) -> SparseMatrix:
    k1, b = scoring
    # Use Python integers: in a large corpus this product overflows 64 bits before the division.
    norms = np.array(
        [
            100 - b + b * doc_length * documents // length
            for doc_length in batch["length"].to_pylist()
        ]
    )
    row_idx = np.repeat(
        np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy()
    )
    terms, tfs = (
        batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "tfs")
    )
    impacts = 10**9 * tfs // (1000 * tfs + k1 * norms[row_idx])
    return SparseMatrix(row_idx, terms, impacts).where(impacts > 0)
