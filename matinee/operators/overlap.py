"""Exact set-overlap join: find members that share groups without a full self-join per group.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If two members share ``t`` groups,
the smallest of these is not among the ``t - 1`` largest groups of either. Each member's ``t - 1``
largest groups are therefore deferred: candidate pairs are generated from the remaining groups,
and the deferred groups are then looked up for those candidates only. For ``t`` of 2 or more, the
largest group overall generates no candidates, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join
from matinee.operators.running import with_running_aggregates, estimate_slice_count
from matinee.session import shuffle_partitions
from matinee.sources.scratch import materialize

# Target number of members per tile (salt bucket) when generating a group's candidate pairs.
TILE_MEMBERS = 256


def find_overlapping_pairs(
    memberships: DataFrame, required: Callable[[Column], Column]
) -> DataFrame:
    """Return all pairs whose shared group count meets both members' overlap thresholds.

    ``memberships`` must have distinct, non-null (``member``, ``group``) pairs and may include the
    group's ``weight``. ``required`` maps a member's group count to the minimum number it must
    share. The result contains members ``a`` < ``b``, their group counts ``size_a`` and
    ``size_b``, the number of ``shared`` groups and the total ``weight`` of those groups.
    """
    if "weight" not in memberships.columns:
        memberships = memberships.withColumn("weight", F.lit(1))
    flagged_memberships = _defer_largest_groups(materialize(memberships), required)
    candidates = materialize(
        _find_candidate_pairs(flagged_memberships.filter(~F.col("aside")), required)
    )
    pairs = (
        candidates.unionByName(_find_deferred_overlaps(candidates, flagged_memberships))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum("shared").alias("shared"), F.sum("weight").alias("weight"))
    )
    return pairs.filter(F.col("shared") >= _required_pair_overlap(required))


def _required_pair_overlap(required: Callable[[Column], Column]) -> Column:
    return F.greatest(required(F.col("size_a")), required(F.col("size_b")))


def _defer_largest_groups(
    memberships: DataFrame, required: Callable[[Column], Column]
) -> DataFrame:
    """Return eligible memberships with the member's ``size`` and the deferral flag ``aside``."""
    size = F.col("size")
    members = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("size"))
        .filter(size >= required(size))
    )
    groups = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    with_counts = skew_join(
        skew_join(memberships, members, "member", "inner"), groups, "group", "inner"
    )
    ranked = with_running_aggregates(
        with_counts.withColumn("rarity", -F.col("crowd")),
        "member",
        ["rarity", "group"],
        sums={"larger": F.lit(1)},
        slices=estimate_slice_count(memberships, "member", "group"),
    )
    is_deferred = F.col("larger") < required(size) - 1
    return materialize(ranked.withColumn("aside", is_deferred).drop("rarity", "larger"))


def _find_candidate_pairs(
    memberships: DataFrame, required: Callable[[Column], Column]
) -> DataFrame:
    """Self-join memberships on group to get candidate pairs with their overlap count and weight."""
    num_partitions = shuffle_partitions(memberships.sparkSession)
    tiled = memberships.withColumn(
        "tiles", F.least(F.ceil(F.col("crowd") / TILE_MEMBERS), F.lit(num_partitions))
    )
    salted_df = tiled.select(
        "group",
        F.pmod(F.xxhash64("member"), F.col("tiles")).alias("tile"),
        F.col("member").alias("a"),
        F.col("size").alias("size_a"),
        "weight",
    ).repartition(num_partitions, "group", "tile")
    replicated_df = tiled.select(
        "group",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.col("member").alias("b"),
        F.col("size").alias("size_b"),
    )
    has_enough_groups = F.least("size_a", "size_b") >= _required_pair_overlap(required)
    return (
        salted_df.join(replicated_df.hint("shuffle_merge"), ["group", "tile"])
        .filter((F.col("a") < F.col("b")) & has_enough_groups)
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"), F.sum("weight").alias("weight"))
    )


def _find_deferred_overlaps(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per candidate pair and shared group deferred for one or both members."""
    a, b = F.col("a"), F.col("b")
    pair_directions = F.array(
        F.struct(a.alias("member"), b.alias("partner")),
        F.struct(b.alias("member"), a.alias("partner")),
    )
    deferred_lookups = skew_join(
        candidates.select("a", "b", "size_a", "size_b", F.inline(pair_directions)),
        memberships.filter("aside").select("member", "group", "weight"),
        "member",
        "inner",
    )
    partner_memberships = memberships.select(
        F.col("member").alias("partner"), "group", "aside"
    )
    dedup_condition = (F.col("member") == a) | ~F.col("aside")
    return (
        skew_join(deferred_lookups, partner_memberships, ["partner", "group"], "inner")
        .filter(dedup_condition)
        .select("a", "b", "size_a", "size_b", F.lit(1).alias("shared"), "weight")
    )
