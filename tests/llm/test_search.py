"""Tests for pruned top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from matinee.llm.search import to_bounding_vectors, quantize, top_inner_products
from tests.llm.support import add_conflicting_columns, table
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    queries: list[tuple], items: list[tuple], k: int, skip_own: bool = True
) -> list:
    results = []
    for query_id, query in queries:
        candidates = (item for item in items if item[0] != query_id or not skip_own)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return results


def test_upper_bound_is_never_below_inner_product():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-(10**8), 10**8, (200, 12))
    for num_components in (1, 6, 12):
        bounds = to_bounding_vectors(
            vectors, np.linalg.svd(vectors)[2][:num_components].T
        )
        assert (bounds @ bounds.T >= vectors @ vectors.T).all()


@pytest.mark.parametrize("spread, skip_own", [(0.0, True), (1.5, False)])
def test_multi_tile_search_matches_brute_force(spark, spread, skip_own):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(0, 2, (600, 6)) * rng.lognormal(0, spread, (600, 1))).astype(
        int
    )
    vectors[::3], vectors[5:25] = vectors[0], 0
    items = list(zip(rng.permutation(600).tolist(), vectors.tolist()))
    actual = top_inner_products(
        table(spark, VECTOR_SCHEMA, items[::5]),
        table(spark, VECTOR_SCHEMA, items),
        7,
        skip_own=skip_own,
        tile_components=300,
    )
    assert_same_rows(actual, reference_top_k(items[::5], items, 7, skip_own))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [-1]),
        (4, [2**30, 2**30 - 1]),
        (-5, [2**30 - 1, 1] + [1] * 1500),
    ]
    invalid_rows = [(1, [3, -4]), (1, [9, 9]), (6, None), (7, [1, None]), (None, [1])]
    vectors_df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        reference_top_k(valid_rows, valid_rows, 20),
    )


@pytest.mark.parametrize(("kind", "huge"), [("long", 2**62 + 1), ("double", 2.0**100)])
def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(
    spark, kind, huge
):
    items = [
        (1, [64 * 40_000_000, 0, 0]),
        (2, [huge, -huge, 1]),
        (3, [-huge, 0, 0]),
        (4, [0, 0, -9]),
    ]
    queries = [(10, [8, 8, 3]), (11, [0, 0, 2**58])]
    queries_df, items_df = (
        table(
            spark,
            f"vec_id long, vector array<{kind}>",
            [(n, [*map(type(huge), v)]) for n, v in rows],
        )
        for rows in (queries, items)
    )
    integer_items = [(vec_id, [*map(int, vector)]) for vec_id, vector in items]
    assert_same_rows(
        top_inner_products(queries_df, items_df, 3),
        reference_top_k(queries, integer_items, 3),
    )
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        top_inner_products(queries_df, items_df, 4).collect()


def test_empty_queries_or_items_return_no_rows(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(i, [i]) for i in range(30)])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert top_inner_products(empty_df, vectors_df, 1).isEmpty()
    assert top_inner_products(vectors_df, empty_df, 1).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 0.0, float("nan"), float("-inf"), 2.0**120, None]
    quantized = (
        table(spark, "x array<float>", [(values,)]).select(quantize("x", 64)).first()[0]
    )
    assert quantized == [32, -1, 0, None, None, 2**126, None]
