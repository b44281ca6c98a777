"""Tests for set overlap, connected components and hop counts, with large groups and long chains."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matinee.operators import graph, overlap
from tests.support import assert_same_rows, create_df, limit_task_rows

EDGE_SCHEMA = "member BIGINT, group BIGINT"


def chain(members):
    return [(member, group) for group in members[:-1] for member in (group, group + 1)]


@pytest.mark.parametrize("required", [1, 3])
def test_overlapping_pairs_match_brute_force(spark, monkeypatch, required):
    monkeypatch.setattr(overlap, "TILE_MEMBERS", 4)
    rng = random.Random(required)
    member_groups = {
        member: {0, *rng.sample(range(14), member % 7)} for member in range(40)
    }
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [
            (member, group)
            for member in member_groups
            for group in member_groups[member]
        ],
    )
    pairs_df = overlap.find_overlapping_pairs(
        edges_df.withColumn("weight", F.col("group") * 10), lambda _: F.lit(required)
    )
    expected = [
        (
            a,
            b,
            len(member_groups[a]),
            len(member_groups[b]),
            len(shared),
            10 * sum(shared),
        )
        for a, b in combinations(member_groups, 2)
        if len(shared := member_groups[a] & member_groups[b]) >= required
    ]
    assert_same_rows(pairs_df, expected)


def test_large_group_counts_toward_overlap_without_generating_all_pairs(spark):
    # Generating all pairs in this group would produce 20 billion rows.
    large_group_df = spark.range(200_000).select(
        F.col("id").alias("member"), F.lit(0).alias("group")
    )
    edges_df = large_group_df.union(
        create_df(spark, EDGE_SCHEMA, [(5, 1), (6, 1), (7, 2), (-1, 2)])
    )
    pairs_df = overlap.find_overlapping_pairs(edges_df, lambda _: F.lit(2))
    assert_same_rows(pairs_df.select("a", "b", "shared"), [(5, 6, 2)])


@pytest.mark.parametrize("task_rows", [100_000, 10])
def test_connected_components_handles_long_chains(spark, task_rows):
    edges = chain(range(300)) + chain(range(400, 403)) + [(999, 999)]
    with limit_task_rows(spark, task_rows):
        labels_df = graph.connected_components(create_df(spark, EDGE_SCHEMA, edges))
    components_df = labels_df.groupBy("component").agg(
        F.min("member"), F.max("member"), F.count("*")
    )
    assert_same_rows(components_df.drop("component"), [(0, 299, 300), (400, 402, 3)])


def test_multi_source_hop_counts_on_long_chain(spark):
    edges_df = create_df(
        spark, EDGE_SCHEMA, chain(range(2000)) + chain(range(3000, 3003))
    )
    hops_df = graph.shortest_hop_counts(
        create_df(spark, "member BIGINT", [(0,), (1999,), (-5,)]), edges_df
    )
    assert_same_rows(hops_df, [(n, min(n, 1999 - n)) for n in range(2000)] + [(-5, 0)])


def test_hop_counts_when_remaining_graph_never_fits_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(graph, "HOPS_PER_RESULT", 3)
    with limit_task_rows(spark, 1):
        edges_df = create_df(spark, EDGE_SCHEMA, chain(range(6)) + chain(range(10, 13)))
        hops_df = graph.shortest_hop_counts(
            create_df(spark, "member BIGINT", [(0,)]), edges_df
        )
    assert_same_rows(hops_df, [(n, n) for n in range(6)])


def test_reachable_memberships_returns_only_source_components(spark):
    reachable = [(1, 10), (2, 10), (2, 11), (3, 11)]
    unreachable = [(4, 12), (5, 12)]
    edges_df = create_df(spark, "member BIGINT, group BIGINT", reachable + unreachable)
    assert_same_rows(
        graph.reachable_memberships(
            create_df(spark, "member BIGINT", [(3,)]), edges_df
        ),
        reachable,
    )
