"""Test the prefix trie against brute-force prefix enumeration. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matinee.llm.queries import conversation_prefixes, read_table, with_ending_digests
from matinee.llm.trie import prefix_trie
from tests.llm.support import add_conflicting_columns, table
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(chats: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(chats.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(
                [path[: depth + 1]] if depth < len(path) else []
            )
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(node and node[-1][1])
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(chats[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        totals = len(ids), len(child_nodes), leaf_counts[node], saved_tokens[node]
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                *totals,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return rows


def chats_to_rows(chats: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, 3 * i or None, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("sizes", [{}, {"band_turns": 2, "block_keys": 1}])
def test_handles_shared_prefixes_and_duplicate_long_and_empty_conversations(
    spark, sizes
):
    rng = random.Random(0)
    messages = [("user", "Hi"), ("user", None), (None, "é😀"), ("a:", "b"), ("a", ":b")]
    ids = rng.sample(range(-500, 500), 600)
    chats = {
        n: rng.choices(messages, [9, 5, 2, 1, 1], k=rng.randrange(9)) for n in ids[:400]
    }
    chats |= dict.fromkeys(ids[400:], [("user", ""), *messages[:3]])
    long_chat = rng.choices(messages, k=600)
    chats |= {
        2**63 - 1: long_chat,
        601: long_chat[:512],
        602: [*long_chat[:300], ("user", "x" * 2_000_000)],
    }
    conv_ids_df = table(spark, "conv_id long", [(n,) for n in [*chats, None]])
    turns_df = add_conflicting_columns(
        table(spark, TURN_SCHEMA, [*chats_to_rows(chats), (None, 1, "user", "Hi")])
    )
    assert_same_rows(
        with_ending_digests(prefix_trie(turns_df, conv_ids_df, **sizes)),
        reference_trie(chats),
    )


def test_keeps_tied_turns_in_deterministic_order_and_accepts_custom_size(spark):
    tied_turns = [("user", "a b"), ("user", "c d"), ("user", "a b")]
    rows = [(1, 0, *turn) for turn in tied_turns] + [
        (2, 5, *turn) for turn in sorted(tied_turns)
    ]
    trie = prefix_trie(
        table(spark, TURN_SCHEMA, rows), size=F.size(F.split("text", " "))
    )
    totals_df = trie.nodes.select("depth", "n_convs", "saved_tokens")
    assert_same_rows(totals_df, [(0, 2, 6), (1, 2, 6), (2, 2, 4), (3, 2, 2)])
    assert_same_rows(trie.endings, [(1, 1, 3), (2, 1, 3)])


def test_empty_input_returns_no_nodes(spark):
    assert with_ending_digests(prefix_trie(table(spark, TURN_SCHEMA, []))).isEmpty()


def test_conversation_prefixes_query_matches_brute_force(spark, delivered_dir):
    chats = defaultdict(list)
    for row in (
        read_table(spark, delivered_dir, "conversations").orderBy("turn").collect()
    ):
        chats[row.conv_id].append((row.role, row.text))
    assert_same_rows(conversation_prefixes(spark, delivered_dir), reference_trie(chats))
