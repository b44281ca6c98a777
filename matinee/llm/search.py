"""Exact top-k inner product search, pruned as in FEXIPRO (Li, Chan, Yiu and Mamoulis, 2017).

Items are scanned in descending norm order, and a query terminates once no remaining item can reach
its k-th best score. Until then, a partial product is computed over the items' leading singular
vectors, and Cauchy-Schwarz bounds the remainder. Only pairs whose upper bound reaches the k-th best
score are scored in full, using integer arithmetic so that rounding never affects the result.

The work is partitioned into tiles, each pairing one item block with one hash bucket (``lane``) of
queries. Blocks are processed in waves of increasing size, and the scores from each wave are used to
prune later blocks for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.constraints import enforce_constraint
from matinee.operators.numbering import number_rows
from matinee.session import shuffle_partitions
from matinee.sources.scratch import materialize

# Each wave covers the block range [start, start * WAVE_GROWTH).
WAVE_GROWTH = 4

# Dimensions beyond this are not rotated, which caps the Gram matrix collected to the driver.
MAX_ROTATED_DIMENSIONS = 1024

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 256
_ITEM_BATCH_SIZE = 2048
_COMPONENTS_PER_BATCH = 1 << 17


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where the result is not finite.

    Values remain doubles, which represent the results exactly at any magnitude.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    energy: float = 0.85,
    tile_components: int = 1 << 22,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` items.

    Both inputs have a ``vec_id`` and an integer-valued ``vector``. Ties go to the smaller id, and
    ``skip_own`` excludes the item with the same id as the query. ``energy`` is the fraction of the
    items' squared norm covered by the partial products, and ``tile_components`` is the approximate
    maximum number of values on each side of a tile. Neither affects the result.

    Rows with a null id or vector, or a null or non-finite component, are ignored, and empty input
    returns no rows. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Intermediate products may exceed 64 bits; an error is raised
    only if such a score would be returned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    num_partitions = shuffle_partitions(items.sparkSession)
    queries = materialize(
        _select_valid_vectors(queries).withColumn("floor", F.lit(_LOWEST))
    )
    # Only the first k copies of a vector can be returned, plus one if a self-match is excluded.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates_df = (
        _select_valid_vectors(items)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    items = number_rows(
        candidates_df.drop("copy"), [F.desc("norm"), "vec_id"], "place", after=-1
    )

    (query_count, query_dim), (item_count, item_dim) = map(
        _get_matrix_shape, (queries, items)
    )
    tile_rows = max(k + 1, tile_components // max(query_dim, item_dim))
    block_rows = min(tile_rows, max(8 * k, -(-item_count // num_partitions)))
    items = items.withColumn("block", F.expr(f"place div {block_rows}"))
    axes = _leading_axes(items, min(item_dim, MAX_ROTATED_DIMENSIONS), energy)

    def search_blocks(
        queries_df: DataFrame, blocks_df: DataFrame, num_buckets: int
    ) -> DataFrame:
        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return _search_tile(
                left, right.sort_by("place"), axes, item_dim, k, skip_own
            )

        bucketed_df = queries_df.withColumn(
            "lane", F.pmod(F.hash("vec_id"), F.lit(num_buckets))
        )
        replicated_df = blocks_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        left, right = (
            df.repartition(num_partitions, "block", "lane").groupBy("block", "lane")
            for df in (bucketed_df, replicated_df)
        )
        return left.cogroup(right).applyInArrow(search_tile, _MATCH_SCHEMA)

    num_buckets = max(1, -(-query_count // tile_rows))
    initial_matches_df = search_blocks(
        queries.withColumn("block", F.lit(0).cast("long")),
        items.filter(F.col("place") < block_rows),
        max(num_buckets, min(num_partitions, query_count // _QUERY_BATCH_SIZE)),
    )
    top_k_df = materialize(_rank_top_k(initial_matches_df, k))
    block_starts_df = items.filter(F.col("place") % block_rows == 0)
    max_norms_df = materialize(
        block_starts_df.select("block", F.col("norm").alias("longest"))
    )
    num_blocks = -(-item_count // block_rows)
    wave = range(1)
    while wave := range(wave.stop, min(num_blocks, wave.stop * WAVE_GROWTH)):
        routed_df = _route_queries_to_blocks(
            queries, top_k_df.filter(F.col("rank") == k), max_norms_df, wave
        )
        if (max_block := routed_df.agg(F.max("block")).first()[0]) is None:
            break
        matches_df = search_blocks(
            routed_df,
            items.filter(F.col("block").between(wave.start, max_block)),
            num_buckets,
        )
        top_k_df = materialize(
            _rank_top_k(matches_df.unionByName(top_k_df.drop("rank")), k)
        )
    return enforce_constraint(
        top_k_df,
        ~F.col("score").isin(_LOWEST, _HIGHEST),
        "A score does not fit 64 bits",
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    is_floating = dict(rows.dtypes)["vector"] in ("array<float>", "array<double>")
    vector = F.col("vector").cast("array<double>" if is_floating else "array<bigint>")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = rows.filter(F.isnotnull("vec_id") & is_finite)
    deduplicated_df = valid_df.groupBy(F.col("vec_id").cast("long")).agg(F.min(vector))
    return deduplicated_df.toDF("vec_id", "vector").withColumn("norm", norm)


def _get_matrix_shape(rows: DataFrame) -> tuple[int, int]:
    return rows.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k:d}"
    )


def _route_queries_to_blocks(
    queries: DataFrame, kth_best_df: DataFrame, max_norms_df: DataFrame, wave: range
) -> DataFrame:
    """Pair each query with every ``block`` in the wave that may reach its threshold (``floor``)."""
    thresholds_df = kth_best_df.select(F.col("query_id").alias("vec_id"), "score")
    block_ids = F.sequence(F.lit(wave[0]).cast("long"), F.lit(wave[-1]))
    return (
        queries.join(thresholds_df, "vec_id", "left")
        .withColumn("floor", F.coalesce("score", "floor"))
        .withColumn("block", F.explode(block_ids))
        .join(max_norms_df, "block")
        .filter(
            F.col("norm") * F.col("longest") * (1 + _ROUNDING_TOLERANCE)
            >= F.col("floor")
        )
        .select(*queries.columns, "block")
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(dim, sizes.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _leading_axes(items: DataFrame, dim: int, energy: float) -> np.ndarray:
    """Return, as columns, the leading right singular vectors covering the ``energy`` fraction."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partials_df = items.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    axes, eigenvalues, _ = np.linalg.svd(gram.reshape(dim, dim), hermitian=True)
    return axes[
        :, : np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    ]


def to_bounding_vectors(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto ``axes`` and append the residual norm.

    Inner products of the results are upper bounds on the true inner products.
    """
    projected = vectors[:, : len(axes)] @ axes
    squared_norms = np.square(vectors, dtype=float).sum(axis=1) * (
        1 + _ROUNDING_TOLERANCE
    )
    return np.c_[
        projected,
        np.sqrt(np.maximum(squared_norms - np.square(projected).sum(axis=1), 0)),
    ]


def _search_tile(
    queries: pa.Table,
    items: pa.Table,
    axes: np.ndarray,
    dim: int,
    k: int,
    skip_own: bool,
) -> pa.Table:
    item_ids = items["vec_id"].to_numpy()
    item_norms = items["norm"].to_numpy()
    item_vectors = _to_matrix(items["vector"].combine_chunks(), dim)
    item_bounds = to_bounding_vectors(item_vectors, axes)
    results = [np.empty((3, 0), np.int64)]
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        thresholds = batch["floor"].to_numpy().copy()
        query_norms = batch["norm"].to_numpy() * (1 + _ROUNDING_TOLERANCE)
        query_vectors = _to_matrix(batch["vector"], dim)
        query_bounds = to_bounding_vectors(query_vectors, axes)
        top_k, start = np.empty((3, 0), np.int64), 0
        while start < len(items):
            active_idx = np.flatnonzero(query_norms * item_norms[start] >= thresholds)
            if not len(active_idx):
                break
            end = start + min(start + k + 1, _ITEM_BATCH_SIZE)
            upper_bounds = np.maximum(
                query_bounds[active_idx] @ item_bounds[start:end].T, _LOWEST
            )
            query_idx, item_idx = np.nonzero(
                upper_bounds >= thresholds[active_idx, None]
            )
            query_idx = active_idx[query_idx]
            item_idx = item_idx + start
            start = end
            fits_int64 = (query_norms[query_idx] + 1) * (
                item_norms[item_idx] + 1
            ) < 2.0**62
            scores = np.empty(len(query_idx), np.int64)
            scores[fits_int64] = _paired_inner_products(
                query_vectors, query_idx[fits_int64], item_vectors, item_idx[fits_int64]
            )
            scores[~fits_int64] = list(
                map(
                    _saturating_inner_product,
                    query_vectors[query_idx[~fits_int64]],
                    item_vectors[item_idx[~fits_int64]],
                )
            )
            is_match = (scores >= thresholds[query_idx]) & ~(
                skip_own & (query_ids[query_idx] == item_ids[item_idx])
            )
            matches = np.stack([query_idx, item_ids[item_idx], scores])[:, is_match]
            top_k = _keep_top_k(np.hstack([top_k, matches]), thresholds, k)
        results.append(np.stack([query_ids[top_k[0]], top_k[1], top_k[2]]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _paired_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    num_batches = 1 + len(left_idx) * left.shape[1] // _COMPONENTS_PER_BATCH
    index_batches = zip(
        np.array_split(left_idx, num_batches), np.array_split(right_idx, num_batches)
    )
    batches = (
        [rows.astype(np.int64, copy=False) for rows in (left[a], right[b])]
        for a, b in index_batches
    )
    return np.concatenate([np.einsum("ij,ij->i", *operands) for operands in batches])


def _saturating_inner_product(one: np.ndarray, other: np.ndarray) -> int:
    """Return the exact inner product, clamped to the signed 64-bit range."""
    return min(max(sum(int(x) * int(y) for x, y in zip(one, other)), _LOWEST), _HIGHEST)


def _keep_top_k(matches: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` matches per query, as columns of (query index, item id, score).

    Updates ``thresholds`` in place to the k-th best score of each query that has one.
    """
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    rank = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    thresholds[matches[0, rank == k - 1]] = matches[2, rank == k - 1]
    return matches[:, rank < k]
