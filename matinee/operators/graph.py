"""Graph reachability between members that are connected by a shared group.

The input has ``member`` and ``group`` ids. Connections are traversed through the group and never
expanded into pairs, so a group of n members takes n rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.operators.folds import FoldFunction, walk_groups
from matinee.operators.joins import skew_join, semi_join, anti_join
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize

# Materialize the visited members as one DataFrame after this many hops to keep query plans small.
HOPS_PER_RESULT = 32


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``member`` and a ``component`` label for each member connected to another.

    The label is one of the component's members. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each iteration merges every node into the neighbour with the lowest hash
    under a new seed, which shrinks the graph by a constant factor regardless of its diameter.
    Once the remaining graph fits in a single task, it is finished with union-find.
    """
    max_rows = rows_per_task(memberships.sparkSession)
    hubs = memberships.groupBy("group").agg(F.min("member").alias("a"))
    edges = _distinct_edges(
        skew_join(memberships, hubs, "group", "inner"), "a", "member"
    )
    levels = []
    while not levels or edges.count() > max_rows:
        leaders = materialize(_select_leaders(edges, seed=len(levels)))
        levels.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, "inner"
            )
        edges = _distinct_edges(edges, "leader_a", "leader_b")

    labels = _fold_in_single_task(edges, _union_find, "node BIGINT, leader BIGINT")
    for leaders in reversed(levels):
        joined_df = skew_join(leaders, labels.toDF("leader", "final"), "leader")
        labels = joined_df.select("node", F.coalesce("final", "leader").alias("leader"))
    return labels.toDF("member", "component")


def _fold_in_single_task(
    df: DataFrame, fold_fn: FoldFunction, schema: str
) -> DataFrame:
    """Apply ``fold_fn`` to all rows in a single task. The caller must check that they fit."""
    single_group_df = df.withColumn("_all", F.lit(0))
    columns = df.columns
    return walk_groups(single_group_df, "_all", columns, columns, fold_fn, schema).drop(
        "_all"
    )


def _union_find(edges: Iterator[tuple]) -> list[tuple[int, int]]:
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        parents[find_root(a)] = find_root(b)
    return [(node, find_root(node)) for node in parents]


def _distinct_edges(df: DataFrame, one: str, other: str) -> DataFrame:
    edges = df.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    return materialize(edges.filter(F.col("a") != F.col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``leader`` of each ``node``: itself or the neighbour with the lowest hash."""

    def seeded_hash(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    neighbours = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbours = neighbours.groupBy("node").agg(
        F.min_by("other", seeded_hash("other")).alias("other")
    )
    leader = F.when(
        seeded_hash("other") < seeded_hash("node"), F.col("other")
    ).otherwise(F.col("node"))
    return min_neighbours.select("node", leader.alias("leader"))


def reachable_memberships(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the memberships in the connected component of any ``member`` of ``sources``."""
    labels = materialize(connected_components(memberships))
    reachable_members = semi_join(
        labels, semi_join(labels, sources, "member"), "component"
    )
    return semi_join(memberships, reachable_members, "member", unique=True)


def shortest_hop_counts(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each reachable ``member`` and its minimum ``hops`` from any member of ``sources``.

    Runs a breadth-first search over only the sources' components, so unreachable rows are not
    scanned on each hop. A hop needs only the last two frontiers and materializes only the next.
    Whenever half of the members have been visited, their memberships are pruned, so the input
    shrinks as the search proceeds. Once the frontier stops growing and the remaining rows fit in
    a single task, that task finishes the search, which avoids a Spark job per remaining hop.
    """
    max_rows = rows_per_task(memberships.sparkSession)
    frontier = prev_frontier = materialize(sources.select("member").distinct())
    links, row_count, member_count = _materialize_with_counts(
        reachable_memberships(frontier, materialize(memberships))
    )
    visited_dfs = [frontier.withColumn("hops", F.lit(0))]
    visited_since_prune = frontier_size = 0
    for hops in count(1):
        groups = (
            semi_join(links, frontier, "member", unique=True).select("group").distinct()
        )
        neighbours = semi_join(links, materialize(groups), "group", unique=True).select(
            "member"
        )
        next_frontier = neighbours.distinct().join(
            frontier.union(prev_frontier), "member", "left_anti"
        )
        frontier, prev_frontier = materialize(next_frontier), frontier
        frontier_size, prev_frontier_size = frontier.count(), frontier_size
        if frontier_size == 0:
            break
        visited_since_prune += prev_frontier_size
        if 2 * visited_since_prune >= member_count:
            links, row_count, member_count = _materialize_with_counts(
                anti_join(links, union_all(visited_dfs), "member", unique=True)
            )
            visited_since_prune = 0
        visited_dfs.append(frontier.withColumn("hops", F.lit(hops)))
        if frontier_size <= prev_frontier_size and row_count <= max_rows:
            remaining_df = links.join(union_all(visited_dfs), "member", "left")
            visited_dfs.append(
                _fold_in_single_task(
                    remaining_df,
                    partial(_breadth_first_search, hops),
                    "member BIGINT, hops INT",
                )
            )
            break
        if len(visited_dfs) >= HOPS_PER_RESULT:
            visited_dfs = [materialize(union_all(visited_dfs))]
    return union_all(visited_dfs)


def _materialize_with_counts(memberships: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the materialized memberships, their row count and approximate member count."""
    links = materialize(memberships.select("member", "group"))
    return links, *links.agg(F.count("*"), F.approx_count_distinct("member")).first()


def _breadth_first_search(
    hops: int, links: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    groups_by_member, members_by_group, frontier = (
        defaultdict(list),
        defaultdict(list),
        set(),
    )
    for member, group, known_hops in links:
        groups_by_member[member].append(group)
        members_by_group[group].append(member)
        if known_hops is not None:
            frontier.add(member)
    while frontier:
        hops += 1
        groups = {
            group for member in frontier for group in groups_by_member.pop(member)
        }
        frontier = {
            m
            for group in groups
            for m in members_by_group.pop(group, ())
            if m in groups_by_member
        }
        yield from ((member, hops) for member in frontier)
