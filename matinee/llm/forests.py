"""Build a trie from a set of keys using union-find over the common prefixes of adjacent sorted keys.

A key is a sequence of fixed-width steps, the first of which identifies its tree. In sorted order,
any prefix shared by two keys is also shared by every key between them. Merging adjacent keys in
descending order of common prefix length therefore builds the trie bottom-up, and every merge
happens at a branching node.

Spark range-partitions and sorts the keys, and each task processes its partition in bounded blocks.
Only the ancestors of a block's first and last key can have descendants outside the block. These
nodes stay open, with their completed subtrees aggregated into totals, and form the much smaller
key set of the next pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.session import shuffle_partitions
from matinee.sources.scratch import materialize_with_metrics

# A step is a digest followed by its size as a big-endian 32-bit integer.
DIGEST_BYTES = 16
STEP_BYTES = DIGEST_BYTES + 4

TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved"]

_NO_MEMBER = (1 << 63) - 1
_ROWS_PER_BATCH = 4096
_NUMERIC_COLUMNS = ["conv_id", "depth", *TOTAL_COLUMNS]
_BINARY_COLUMNS = ["key", "node", "parent"]
_OUTPUT_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in _NUMERIC_COLUMNS]
    + [(n, pa.binary()) for n in _BINARY_COLUMNS]
)


def node_id(key: Column | str) -> Column:
    """Return the id of the node at which a key ends."""
    return F.unhex(F.left(F.sha2(key, 256), F.lit(2 * DIGEST_BYTES)))


def build_forest(keys: DataFrame, height: int, keys_per_block: int) -> DataFrame:
    """Return every ``node`` with its ``parent``, ``depth``, minimum ``conv_id`` and ``TOTAL_COLUMNS``.

    Each row of ``keys`` has a ``key`` of at most ``height`` steps after the first, the ``depth`` at
    which it ends, a ``conv_id`` and its contribution to the totals. A full-height key continues
    elsewhere and is not counted as a leaf. A block leaves at most two nodes open per depth and
    holds at least twice that many keys, so every pass at least halves the key count.
    """
    max_partitions = shuffle_partitions(keys.sparkSession)
    block_size = max(keys_per_block, 8 * (height + 1))
    schema = ", ".join(
        [f"{name} long" for name in _NUMERIC_COLUMNS]
        + [f"{name} binary" for name in _BINARY_COLUMNS]
    )
    aggregates = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    ]
    completed = []
    num_partitions = max_partitions
    is_last_pass = False
    while True:
        distinct = (
            keys.groupBy("key", "depth")
            .agg(*aggregates)
            .select("key", *_NUMERIC_COLUMNS)
        )
        partitioned = (
            distinct.repartition(1)
            if is_last_pass
            else distinct.repartitionByRange(num_partitions, "key")
        )
        merge = partial(_merge_partition, height, block_size, is_last_pass)
        nodes, num_open = materialize_with_metrics(
            partitioned.sortWithinPartitions("key").mapInArrow(merge, schema),
            F.count("key"),
        )
        completed.append(nodes.filter(F.isnull("key")).drop("key"))
        if not num_open:
            return union_all(completed)
        keys = nodes.dropna(subset="key")
        num_partitions = max(1, min(max_partitions, num_open // block_size))
        is_last_pass = num_open <= block_size


@dataclass(slots=True)
class _ComponentRoot:
    """The current root node of a component. ``key`` is the node's path and ends at ``depth``."""

    key: bytes
    conv_id: int
    depth: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    is_open: bool = False

    def absorb(self, other: _ComponentRoot) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.is_open |= other.is_open

    def numbers(self) -> tuple:
        return (
            self.conv_id,
            self.depth,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved,
        )


def _merge_partition(
    height: int, size: int, is_whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    roots = (
        _ComponentRoot(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    while block := list(islice(roots, size)):
        block[0].is_open = block[-1].is_open = not is_whole
        rows = _merge_block(block, height)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=_OUTPUT_SCHEMA
            )


def _common_prefix_steps(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return (8 * length - difference.bit_length()) // (8 * STEP_BYTES)


def _merge_block(roots: list[_ComponentRoot], height: int) -> Iterator[tuple]:
    parents = list(range(len(roots)))

    def find(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    edges = [
        (_common_prefix_steps(a.key, b.key), index)
        for index, (a, b) in enumerate(pairwise(roots))
    ]
    for prefix_steps, index in sorted(edges, reverse=True):
        if prefix_steps:
            left, right = find(index), find(index + 1)
            yield from _ascend_to_prefix(roots[left], prefix_steps, height)
            yield from _ascend_to_prefix(roots[right], prefix_steps, height)
            roots[left].absorb(roots[right])
            parents[right] = left
    for index, root in enumerate(roots):
        if parents[index] == index:
            yield from _ascend_to_prefix(root, 0, height)


def _ascend_to_prefix(
    root: _ComponentRoot, prefix_steps: int, height: int
) -> Iterator[tuple]:
    """Move ``root`` up to its ancestor of ``prefix_steps`` steps, yielding the nodes below that ancestor."""
    key = root.key
    key_steps = len(root.key) // STEP_BYTES
    if key_steps == prefix_steps:
        return
    root.key = key[: prefix_steps * STEP_BYTES]
    if root.is_open:
        if root.n_convs:
            yield *root.numbers(), key, None, None
        root.conv_id, root.depth = _NO_MEMBER, root.depth - (key_steps - prefix_steps)
        root.n_convs = root.n_children = root.n_leaves = root.saved = 0
        return
    if not root.n_children and key_steps <= height:
        root.n_leaves = 1
    prefix_hash = hashlib.sha256(root.key)
    node_ids = [prefix_hash.digest()[:DIGEST_BYTES] if prefix_steps else None]
    sizes = []
    for start in range(len(root.key), len(key), STEP_BYTES):
        prefix_hash.update(step := key[start : start + STEP_BYTES])
        node_ids.append(prefix_hash.digest()[:DIGEST_BYTES])
        sizes.append(int.from_bytes(step[DIGEST_BYTES:]))
    while sizes:
        root.saved += (root.n_convs - 1) * sizes.pop()
        yield *root.numbers(), None, node_ids.pop(), node_ids[-1]
        root.depth, root.n_children = root.depth - 1, 1
