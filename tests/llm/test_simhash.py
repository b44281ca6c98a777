"""Test SimHash and covering LSH against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from matinee.llm.covering import covering_masks, hamming_components
from matinee.llm.queries import read_table, simhash_groups
from matinee.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows

UINT64_MASK = (1 << 64) - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_clusters(values: set[int], radius: int) -> list[set[int]]:
    groups = []
    for value in values:
        connected = [
            g
            for g in groups
            if any(((value ^ v) & UINT64_MASK).bit_count() <= radius for v in g)
        ]
        groups = [g for g in groups if g not in connected] + [{value}.union(*connected)]
    return groups


def reference_result(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_doc_ids = {
        value: min(
            (i for i, v in fingerprints if v in group and i is not None), default=None
        )
        for group in reference_clusters({value for _, value in fingerprints}, 3)
        for value in group
    }
    return [(doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\x0b\r\n"),
    (4, "One"),
    (5, "oNE"),
    (6, "É two"),
    (7, "é two"),
    (8, "no break here 😀 at all"),
    (9, generate_text(1, 600)),
    (9, generate_text(1, 600)),
    (9, generate_text(2, 50)),
    (None, generate_text(1, 600) + " more"),
    (None, generate_text(3, 50)),
    (10, generate_text(4, 200_000)),
    *((20 + i, f"{generate_text(5, 400)} tail{i}") for i in range(30)),
]


@pytest.mark.parametrize("fixed", [0, covering_masks(3)[0], covering_masks(3)[-1]])
def test_any_three_free_bits_are_excluded_by_some_mask(fixed):
    masks = covering_masks(3, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )


def test_one_split_leaves_at_most_fifteen_free_bits():
    refined_masks = [
        mask
        for coarse_mask in covering_masks(3)
        for mask in covering_masks(3, coarse_mask)
    ]
    assert max((~mask & UINT64_MASK).bit_count() for mask in refined_masks) <= 15


@pytest.mark.parametrize("radius, bucket_limit", [(3, 1000), (3, 8), (1, 4)])
def test_bucket_splitting_preserves_connected_components(spark, radius, bucket_limit):
    rng, values = random.Random(radius), set()
    for _ in range(4):
        variants = [rng.getrandbits(64)]
        for _ in range(60):
            flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
            variants.append(
                rng.choice(variants[:6]) ^ sum(1 << bit for bit in flipped_bits)
            )
        values |= set(map(signed, variants))
    fingerprints_df = table(spark, "fingerprint long", [(value,) for value in values])
    components = {}
    for value, label in hamming_components(
        fingerprints_df, radius, bucket_limit
    ).collect():
        components.setdefault(label, set()).add(value)
    expected = [group for group in reference_clusters(values, radius) if len(group) > 1]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_edge_case_groups_match_brute_force(spark):
    groups_df = near_duplicate_groups(
        add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        groups_df,
        [
            (i, signed(value), min_id)
            for i, value, min_id in reference_result(EDGE_CASE_ROWS)
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 10]
    docs_df = add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    deduped_rows = drop_near_duplicates(docs_df).collect()
    groups = reference_clusters({reference_simhash(text) for _, text in rows}, 3)
    assert [
        sum(reference_simhash(row.text) in group for row in deduped_rows)
        for group in groups
    ] == [1] * len(groups)
    assert {row.doc_id for row in deduped_rows} == {
        min_id for *_, min_id in reference_result(rows)
    }
    assert set(deduped_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, delivered_dir):
    rows = (
        read_table(spark, delivered_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_result(rows)
    ]
    assert_same_rows(simhash_groups(spark, delivered_dir), expected)
