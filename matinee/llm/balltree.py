"""Exact top-k inner product search of sparse integer vectors in a ball tree (Ram and Gray, 2012).

Each node is a ball around the centroid of its rows. Their scores are bounded above by the query's
dot product with the centroid plus the query norm times the radius. Rows differ from the centroid
only in columns where at least one of them is non-zero, so the norm is restricted to those columns.

Nodes are visited best-first for a batch of queries. A subtree is pruned for a query if its upper
bound is below the query's k-th best score. Bounds are rounded up and leaves are scored with
integer arithmetic, so floating-point error never affects the result.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 64

# All terms of a bound are positive, so its relative error is far below this tolerance.
_ROUNDING_TOLERANCE = 1e-7
_NO_ID = np.iinfo(np.int64).max


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with strictly positive values."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def where(self, selector: np.ndarray) -> SparseMatrix:
        """Select entries by boolean mask or index array."""
        return SparseMatrix(*(values[selector] for values in self))


class QueryBatch:
    """A batch of queries, indexed by column, with their current top-k ``scores`` and ``ids``."""

    def __init__(self, entries: SparseMatrix, size: int, k: int) -> None:
        self.entries = entries.where(np.argsort(entries.column, kind="stable"))
        self.size = size
        self.norms = np.sqrt(
            self.sums(entries.row, np.square(entries.value, dtype=float))
        )
        self.scores = np.zeros((size, k), np.int64)
        self.ids = np.full((size, k), _NO_ID)
        self.pairs_scored = 0

    def sums(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the values per query."""
        return np.bincount(rows, values, self.size)

    def can_gain(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Check which bounds could improve the top-k. Ties count because the smaller id wins."""
        return bounds >= np.maximum(self.scores[rows, -1], 1)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate ``ids`` into the top-k, given a query-by-candidate score matrix."""
        rows = np.flatnonzero(self.can_gain(np.arange(self.size), scores.max(axis=1)))
        scores = np.hstack([self.scores[rows], scores[rows]])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top_k, 1)
        self.ids[rows] = np.take_along_axis(ids, top_k, 1)


class BallTreeNode:
    """A ball tree node with its rows' sorted non-zero ``columns``, a ``centre`` and a ``radius``.

    Internal nodes have two ``children``. Leaves store row ``ids`` and column-sorted ``entries``.
    """

    def __init__(
        self,
        entries: SparseMatrix,
        ids: np.ndarray,
        columns: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ) -> None:
        """Build a subtree. The coordinates in ``entries`` index into ``ids`` and ``columns``."""
        column_sums = np.bincount(entries.column, entries.value, len(columns))
        is_nonzero = column_sums > 0
        entries = entries._replace(column=(np.cumsum(is_nonzero) - 1)[entries.column])
        self.columns = columns[is_nonzero]
        self.centre = column_sums[is_nonzero] / len(ids)

        def dot_products(vector: np.ndarray) -> np.ndarray:
            return np.bincount(
                entries.row, entries.value * vector[entries.column], len(ids)
            )

        def find_farthest_row(vector: np.ndarray) -> np.ndarray:
            farthest = entries.where(
                entries.row == np.argmax(sq_norms - 2 * dot_products(vector))
            )
            return np.bincount(farthest.column, farthest.value, len(self.columns))

        sq_norms = np.bincount(
            entries.row, np.square(entries.value, dtype=float), len(ids)
        )
        # Apply the tolerance before subtracting to guard against catastrophic cancellation.
        padded = (sq_norms + np.square(self.centre).sum()) * (1 + _ROUNDING_TOLERANCE)
        self.radius = np.sqrt((padded - 2 * dot_products(self.centre)).max())

        self.children = []
        if len(ids) <= leaf_rows:
            self.entries = entries.where(np.argsort(entries.column, kind="stable"))
            self.ids = ids
            return
        pivot = find_farthest_row(self.centre)
        split_order = np.argsort(
            dot_products(find_farthest_row(pivot) - pivot), kind="stable"
        )
        for half in np.array_split(split_order, 2):
            row_map = np.full(len(ids), -1)
            row_map[half] = np.arange(len(half))
            reindexed = entries._replace(row=row_map[entries.row])
            self.children.append(
                BallTreeNode(
                    reindexed.where(reindexed.row >= 0),
                    ids[half],
                    self.columns,
                    leaf_rows,
                )
            )

    def within(self, query_entries: SparseMatrix) -> tuple[SparseMatrix, np.ndarray]:
        """Return the query entries in this node's columns and their node-local column indices."""
        indices = np.searchsorted(self.columns, query_entries.column)
        in_node = np.append(self.columns, -1)[indices] == query_entries.column
        return query_entries.where(in_node), indices[in_node]

    def bounds(self, queries: QueryBatch, query_entries: SparseMatrix) -> np.ndarray:
        """Return an upper bound on this node's scores for each query in ``query_entries``."""
        query_entries, indices = self.within(query_entries)
        centre_scores = queries.sums(
            query_entries.row, query_entries.value * self.centre[indices]
        )
        norms = np.sqrt(
            queries.sums(query_entries.row, np.square(query_entries.value, dtype=float))
        )
        return np.ceil(
            (centre_scores + norms * self.radius) * (1 + _ROUNDING_TOLERANCE)
        )

    def scores(self, queries: QueryBatch, query_entries: SparseMatrix) -> np.ndarray:
        """Compute the exact inner product of each query with each row of this leaf."""
        query_entries, indices = self.within(query_entries)
        offsets = np.searchsorted(self.entries.column, np.arange(len(self.columns) + 1))
        counts = np.diff(offsets)[indices]
        matches = np.arange(counts.sum()) + np.repeat(
            offsets[indices] - (np.cumsum(counts) - counts), counts
        )
        flat_idx = (
            np.repeat(query_entries.row * len(self.ids), counts)
            + self.entries.row[matches]
        )
        scores = np.zeros(queries.size * len(self.ids), np.int64)
        np.add.at(
            scores,
            flat_idx,
            np.repeat(query_entries.value, counts) * self.entries.value[matches],
        )
        return scores.reshape(queries.size, -1)


def search(root: BallTreeNode, queries: QueryBatch) -> None:
    """Search the tree and update the top-k results of ``queries`` in place."""
    heap, tiebreaker = [], count()

    def get_query_entries(rows: np.ndarray) -> SparseMatrix:
        return queries.entries.where(np.isin(queries.entries.row, rows, kind="table"))

    def enqueue(
        node: BallTreeNode, rows: np.ndarray, query_entries: SparseMatrix
    ) -> None:
        bounds = node.bounds(queries, query_entries)[rows]
        active = queries.can_gain(rows, bounds)
        if active.any():
            priority = (bounds[active] / queries.norms[rows[active]]).max()
            heapq.heappush(
                heap, (-priority, next(tiebreaker), node, rows[active], bounds[active])
            )

    enqueue(root, np.arange(queries.size), queries.entries)
    while heap:
        _, _, node, rows, bounds = heapq.heappop(heap)
        rows = rows[queries.can_gain(rows, bounds)]
        if not len(rows):
            continue
        query_entries = get_query_entries(rows)
        for child in node.children:
            enqueue(child, rows, query_entries)
        if not node.children:
            queries.pairs_scored += len(rows) * len(node.ids)
            queries.offer(node.scores(queries, query_entries), node.ids)
