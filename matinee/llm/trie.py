"""Prefix trie over conversations, with the text size that prefix sharing would save.

Texts are hashed at read time, so raw text is never shuffled. A conversation's ordered digests form
its key in the sorted forests of ``matinee.llm.forests``. To bound row size for very long
conversations, each key is split into bands of turns. Each band starts its own tree, identified by
a hash of all preceding bands, and the totals of those trees are rolled up into the band above.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.llm.corpus import clean_text
from matinee.llm.forests import DIGEST_BYTES, build_forest, node_id
from matinee.operators.changes import union_all
from matinee.operators.joins import skew_join
from matinee.operators.running import with_block
from matinee.sources.scratch import materialize, materialize_with_metrics


class PrefixTrie(NamedTuple):
    """A trie stored as two tables. Nodes are keyed by their minimum ``conv_id`` and ``depth``."""

    # One row per node: ``parent_conv_id``, ``n_convs``, ``n_children``, and the subtree totals
    # ``n_leaves`` and ``saved_tokens`` (the sum of each node's last text size times n_convs - 1).
    nodes: DataFrame
    # One row per conversation (``member``), with its terminal node.
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    size: Column | None = None,
    band_turns: int = 256,
    block_keys: int = 8192,
) -> PrefixTrie:
    """Build a trie from the (``role``, ``text``) sequence of each ``conv_id``, ordered by ``turn``.

    Each distinct prefix gets a node, with the root at depth 0. ``conversations`` can supply
    additional ids; those without turns end at the root. With no conversations, the trie has no
    nodes. ``size`` is the expression for text size and defaults to the length in code points.

    Null roles and texts are treated as empty, null turns sort first, and rows with a null id are
    dropped. Rows with the same turn are all kept and ordered by digest. Turns are compared by
    SHA-256 truncated to 128 bits. ``band_turns`` and ``block_keys`` do not affect the result.
    """
    band_keys, max_band = materialize_with_metrics(
        _build_band_keys(turns, conversations, size, band_turns), F.max("band")
    )
    keys = band_keys.withColumns(
        {
            "n_convs": F.lit(1),
            **dict.fromkeys(("n_children", "n_leaves", "saved"), F.lit(0)),
        }
    )
    if max_band:
        lower_forest = build_forest(keys.filter("band > 0"), band_turns, block_keys)
        parent_band = F.expr(f"depth div {band_turns:d} - 1")
        roots = lower_forest.filter(F.isnull("parent")).withColumn("band", parent_band)
        keys = _with_subtree_totals(keys, roots)
    forest = build_forest(keys, band_turns, block_keys)

    node_lookup = forest.select("node", "conv_id", "depth")
    # Drop lower-band roots: each duplicates the terminal node of a key in the band above.
    unique_nodes = forest.filter("isnotnull(parent) OR depth = 0")
    nodes = skew_join(
        unique_nodes,
        node_lookup.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        "parent",
    )
    last_bands = band_keys.filter(F.col("depth") < (F.col("band") + 1) * band_turns)
    terminal_nodes = last_bands.select(
        F.col("conv_id").alias("member"), node_id("key").alias("node")
    )
    return PrefixTrie(
        nodes.selectExpr(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved AS saved_tokens",
        ),
        skew_join(terminal_nodes, node_lookup, "node", "inner").drop("node"),
    )


def _hex(number: Column, width: int) -> Column:
    return F.lpad(F.hex(number), width, "0")


def _build_band_keys(
    turns: DataFrame,
    conversations: DataFrame | None,
    size: Column | None,
    band_turns: int,
) -> DataFrame:
    """Return the ``key`` and end ``depth`` for each ``conv_id`` and ``band``.

    The last band of a conversation is never full, so it may be empty.
    """
    role = clean_text("role")
    text = clean_text("text")
    digest = F.left(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256),
        F.lit(2 * DIGEST_BYTES),
    )
    text_size = coalesce_zero(F.length(text) if size is None else size.cast("int"))
    steps = materialize(
        turns.filter(F.isnotnull("conv_id")).select(
            F.col("conv_id").cast("long"),
            "turn",
            F.concat(digest, _hex(text_size, 8)).alias("step"),
            # Tiebreaker: duplicate rows are interchangeable, but banding needs a total order.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    banded = with_block(steps, "conv_id", ["turn", "step", "copy"], band_turns)
    if conversations is not None:
        conv_ids = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS block"
        ).dropna()
        banded = union_all([banded, conv_ids], fill=True)
    sorted_steps = F.sort_array(
        F.collect_list(F.when(F.isnotnull("step"), F.struct("turn", "step")))
    )
    is_last = F.isnull(
        F.lead("block").over(Window.partitionBy("conv_id").orderBy("block"))
    )
    bands = (
        banded.groupBy("conv_id", "block")
        .agg(sorted_steps.step.alias("steps"))
        .withColumn("ends_full", is_last & (F.size("steps") == band_turns))
        .withColumn(
            "added", F.explode(F.sequence(F.lit(0), F.col("ends_full").cast("int")))
        )
        .selectExpr(
            "conv_id", "block + added AS band", "if(added = 0, steps, array()) AS steps"
        )
    )
    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "band", "steps")).over(prefix_window)
        for salt in range(2)
    )
    tree_id_parts = [
        *(_hex(coalesce_zero(h), DIGEST_BYTES) for h in prefix_hashes),
        F.lit("0" * 8),
    ]
    return bands.select(
        "conv_id",
        "band",
        (F.col("band") * band_turns + F.size("steps")).alias("depth"),
        F.unhex(F.concat_ws("", *tree_id_parts, "steps")).alias("key"),
    )


def _with_subtree_totals(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """Roll up each lower tree's totals into all earlier bands of its minimum ``conv_id``."""
    rollup_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    totals = roots.select("conv_id", "band", "n_children", "n_leaves", "saved")
    joined = keys.drop(*totals.columns[2:]).join(totals, ["conv_id", "band"], "left")
    running_totals = {
        name: coalesce_zero(F.sum(name).over(rollup_window))
        for name in ("n_leaves", "saved")
    }
    return joined.withColumns(
        {**running_totals, "n_children": coalesce_zero("n_children")}
    )
