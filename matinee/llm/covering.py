"""Cluster 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

For radius r, each bit position gets a non-zero label of r + 1 bits. Each non-zero vector of r + 1
bits defines a hash table over the positions whose label has an odd dot product with it. For any r
labels, some vector is orthogonal to all of them, so two fingerprints that differ in at most r
positions are guaranteed to share a bucket in that vector's table.
"""

from __future__ import annotations

import random
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.operators.graph import connected_components
from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_RADIUS = 7

# At radius 3, one split leaves a bucket with 15 free bits, so no bucket is split twice.
BUCKET_LIMIT = 1 << 15


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed bitmasks such that any ``radius`` bits outside ``fixed_mask`` are 0 in one."""
    vectors = range(1, 2 << radius)
    # Put unit vectors first so every mask adds a bit even when few free bits remain.
    labels = random.Random(0).sample(vectors, len(vectors))
    labels.sort(key=lambda label: label.bit_count() > 1)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]

    def build_mask(vector: int) -> int:
        bits = (
            bit
            for bit, label in zip(free_bits, cycle(labels))
            if (label & vector).bit_count() & 1
        )
        return fixed_mask | sum(
            -1 << bit if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
        )

    return [build_mask(vector) for vector in vectors]


def hamming_components(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Assign a ``component`` label to each ``fingerprint`` within ``radius`` bits of another.

    Input ``fingerprint`` values must be distinct and non-null. There are no false negatives: a
    bucket larger than ``bucket_limit`` is split with new covering masks over its unmasked bits.
    Each bucket emits one row per member rather than one per pair.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must lie between 0 and {MAX_RADIUS}, not {radius}"
        )
    within_limit = F.col("count") <= max(bucket_limit, 1 << radius)
    entries = fingerprints.select(
        "fingerprint", F.explode(_masks_literal(radius, 0)).alias("mask")
    )
    edge_dfs = []
    while True:
        entries = entries.withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = materialize(
            entries.groupBy("mask", "bucket").count().filter("count > 1")
        )
        edge_dfs.append(
            _link_buckets(
                _filter_to_buckets(entries, sizes.filter(within_limit)), radius
            )
        )
        oversized = sizes.filter(~within_limit)
        parent_masks = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        if not parent_masks:
            return connected_components(materialize(union_all(edge_dfs))).toDF(
                "fingerprint", "component"
            )
        child_masks = F.map_from_arrays(
            _long_array_literal(parent_masks),
            F.array(*(_masks_literal(radius, p) for p in parent_masks)),
        )
        split = _filter_to_buckets(entries, oversized).withColumn(
            "mask", F.explode(child_masks[F.col("mask")])
        )
        entries = materialize(split.select("fingerprint", "mask").distinct())


def _long_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<bigint>")


def _masks_literal(radius: int, fixed_mask: int) -> Column:
    return _long_array_literal(covering_masks(radius, fixed_mask))


def _filter_to_buckets(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    return skew_join(entries, buckets, ["mask", "bucket"], "left_semi")


def _link_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Return an edge from each linked ``member`` to its in-bucket component root, ``group``."""

    @F.arrow_udf("array<struct<member: bigint, `group`: bigint>>")
    def find_edges(buckets: pa.Array) -> pa.Array:
        edges = [
            _spanning_links(bucket.values.to_numpy(), radius) for bucket in buckets
        ]
        return pa.array(
            edges, pa.list_(pa.struct({"member": pa.int64(), "group": pa.int64()}))
        )

    buckets = entries.groupBy("mask", "bucket").agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_xor("fingerprint").alias("difference"),
    )
    # In a large corpus most buckets hold one false-positive pair, so filter before the Python UDF.
    is_candidate = (F.size("members") > 2) | (F.bit_count("difference") <= radius)
    return buckets.filter(is_candidate).select(F.inline(find_edges("members")))


def _spanning_links(unvisited: np.ndarray, radius: int) -> list[tuple[int, int]]:
    edges = []
    while len(unvisited) > 1:
        component, unvisited = unvisited[:1].tolist(), unvisited[1:]
        for member in component:
            within_radius = (
                np.bitwise_count((unvisited ^ member).view(np.uint64)) <= radius
            )
            if within_radius.any():
                component.extend(unvisited[within_radius].tolist())
                unvisited = unvisited[~within_radius]
        if len(component) > 1:
            edges.extend((member, component[0]) for member in component)
    return edges
