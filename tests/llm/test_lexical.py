"""Test ranked search against brute-force scoring. All text is synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from matinee.llm.balltree import BallTreeNode, QueryBatch, SparseMatrix, search
from matinee.llm.lexical import rank_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows

QUERY_SCHEMA = "query_id long, text string"


def reference_ranks(queries: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)

    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(tokenize(text)))
    ]
    num_docs = len(doc_term_counts)
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def compute_bm25(query_terms, counts):
        length_norm = 75 + 25 * counts.total() * num_docs // total_tokens
        idf_weights = (
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in query_terms
        )
        return sum(
            w * (10**9 * counts[t] // (1000 * counts[t] + 12 * length_norm))
            for w, t in zip(idf_weights, query_terms)
        )

    results = []
    for query_id, text in queries:
        top_k = sorted(
            (-compute_bm25(tokenize(text), tf), doc_id)
            for doc_id, tf in doc_term_counts
            if doc_id is not None
        )[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def to_sparse(matrix: np.ndarray) -> SparseMatrix:
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix > 0])


def generate_topic_matrix(rng, num_rows: int, upper_bound: int) -> np.ndarray:
    """Generate random rows, each nonzero in a subset of the columns of one of ten topics."""
    topic_mask = np.arange(200) // 20 == rng.integers(0, 10, (num_rows, 1))
    return rng.integers(1, upper_bound, (num_rows, 200)) * (
        topic_mask & (rng.random((num_rows, 200)) < 0.5)
    )


@pytest.mark.parametrize("highest", [2, 10**8])
def test_score_upper_bounds_hold_and_most_subtrees_are_pruned(highest):
    rng = np.random.default_rng(0)
    doc_matrix = generate_topic_matrix(rng, 1500, highest)
    query_matrix = generate_topic_matrix(rng, 30, highest)
    ids = rng.permutation(1500)
    doc_matrix[::3], doc_matrix[1] = doc_matrix[0], 0
    exact_scores = query_matrix @ doc_matrix[np.argsort(ids)].T
    tree = BallTreeNode(to_sparse(doc_matrix), ids, np.arange(200), 8)
    queries = QueryBatch(to_sparse(query_matrix), 30, 5)

    def check_subtree(node: BallTreeNode) -> list[int]:
        subtree_ids = (
            sum(map(check_subtree, node.children), [])
            if node.children
            else node.ids.tolist()
        )
        bounds = node.bounds(queries, queries.entries).astype(np.int64)
        assert (bounds >= exact_scores[:, subtree_ids].max(axis=1)).all()
        return subtree_ids

    assert sorted(check_subtree(tree)) == list(range(1500))
    search(tree, queries)
    expected_ids = np.argsort(-exact_scores, kind="stable")[:, :5]
    assert (queries.ids == expected_ids).all()
    assert (queries.scores == np.take_along_axis(exact_scores, expected_ids, 1)).all()
    assert queries.pairs_scored < 0.25 * exact_scores.size


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 900, "tree_entries": 200, "leaf_rows": 2}]
)
def test_ranking_matches_brute_force_on_edge_cases(spark, sizes):
    docs = [(n, generate_text(n if n % 3 else 0, 5 + n % 3 * n)) for n in range(120)]
    edge_case_texts = [
        None,
        "",
        "?!",
        "ÉTÉ été x_y 4 x",
        "Ta-ta\x00TA 😀",
        "ri " * 500_000 + "lastword",
    ]
    docs += [*enumerate(edge_case_texts, -10), (None, "lastword"), docs[7]]
    query_texts = [
        generate_text(0, 5),
        generate_text(7, 9),
        "ta ta TA ri",
        "été Y 4 X 😀",
        "LastWord",
        "absent",
        "",
        None,
    ]
    queries = [*enumerate(query_texts), (None, "mo")]
    queries_df = table(spark, QUERY_SCHEMA, [*queries, queries[1], (2, "zzz")])
    ranked_df = rank_documents(
        add_conflicting_columns(queries_df),
        add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, docs)),
        7,
        **sizes,
    )
    assert_same_rows(ranked_df, reference_ranks(queries, docs, 7))


def test_returns_no_rows_for_empty_queries_or_corpus(spark):
    for queries, docs in [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]:
        ranked_df = rank_documents(
            table(spark, QUERY_SCHEMA, queries), table(spark, DOCUMENT_SCHEMA, docs), 3
        )
        assert (
            ranked_df.columns == ["query_id", "rank", "doc_id", "score"]
            and ranked_df.isEmpty()
        )
