"""Tests for phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

from __future__ import annotations

import random
import zlib

import pytest

from matinee.llm import phrases
from matinee.llm.phrases import (
    fingerprint_documents,
    fingerprint_similarity,
    parse_phrases,
    phrase_fingerprint,
)
from matinee.llm.queries import document_fingerprints, read_table
from tests.llm.support import add_conflicting_columns, generate_text, table
from tests.support import assert_same_rows

TEXT_PAIR_SCHEMA = "text string, other string"


def reference_phrases(text: str) -> set[str]:
    seen, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def reference_fingerprint(text: str, size: int = 128) -> str:
    def mix_hash(value: int) -> int:
        for multiplier in (0x85EBCA6B, 0xC2B2AE35):
            value = (value ^ value >> 15) * multiplier % 2**32
        return value

    hashes = {
        mix_hash(zlib.crc32(phrase.encode())) for phrase in reference_phrases(text)
    }
    return "".join(f"{value:08x}" for value in sorted(hashes)[:size])


def jaccard(left_text: str, right_text: str) -> float:
    left = reference_phrases(left_text)
    right = reference_phrases(right_text)
    return len(left & right) / len(left | right)


def test_parses_shortest_unseen_phrases():
    assert parse_phrases("abababa😀ab") == {"a", "b", "ab", "aba", "😀"}


def test_fingerprint_similarity_approximates_jaccard(spark):
    rows = [
        (
            generate_text(i, 800),
            generate_text(i, 20 * i) + generate_text(100 + i, 800 - 20 * i),
        )
        for i in range(41)
    ]
    results = fingerprint_documents(
        table(spark, TEXT_PAIR_SCHEMA, rows), {"other": "other"}
    ).collect()
    errors = [row.near_other - jaccard(row.text, row.other) for row in results]
    assert max(map(abs, errors)) < 0.15
    assert abs(sum(errors) / len(errors)) < 0.06
    assert {len(row.fingerprint) for row in results} == {8 * 128}


def test_stored_fingerprints_are_compared_by_bottom_k_hashes(spark):
    rng = random.Random(0)
    set_pairs = [
        [set(rng.sample(range(12), rng.randint(1, 5))) for _ in "ab"]
        for _ in range(200)
    ]
    rows = [
        ["".join(f"{h << 28:08x}" for h in sorted(hashes)) for hashes in pair]
        for pair in set_pairs
    ]
    samples = [(sorted(left | right)[:5], left & right) for left, right in set_pairs]
    expected = [
        len(common.intersection(sample)) / len(sample) for sample, common in samples
    ]
    fingerprints = table(
        spark, TEXT_PAIR_SCHEMA, [*rows, (None, ""), (None, "00000001")]
    )
    actual = fingerprints.select(fingerprint_similarity("text", "other", 5)).collect()
    assert [similarity for (similarity,) in actual] == [*expected, 1, 0]


def test_batched_version_fingerprints_match_individual_fingerprints():
    rng = random.Random(0)

    def generate_random_text() -> str:
        return "".join(rng.choices("ab😀", k=rng.choice([0, 1, 7, 40])))

    for _ in range(900):
        text = generate_random_text()
        versions = [
            text,
            *(
                text[: rng.randint(0, len(text))] + generate_random_text()
                for _ in range(3)
            ),
        ]
        for size in (4, 128):
            expected = [reference_fingerprint(version, size) for version in versions]
            assert phrases._compute_signatures(versions, size) == expected


def test_fingerprint_is_independent_of_input_column(spark):
    texts = [
        "",
        generate_text(1, 5),
        generate_text(1, 400),
        generate_text(1, 300) + generate_text(2, 100),
        generate_text(3, 50),
    ]
    pairs = table(
        spark,
        TEXT_PAIR_SCHEMA,
        [(left, right) for left in texts[:3] for right in texts],
    )
    results = fingerprint_documents(pairs.coalesce(1), {"other": "other"}).collect()
    expected = dict(pairs.select("other", phrase_fingerprint("other")).collect())
    assert len(set(expected.values())) == len(texts)
    for row in results:
        assert (row.fingerprint, row.other_fingerprint) == (
            expected[row.text],
            expected[row.other],
        )


def test_handles_edge_case_rows(spark):
    rows = [(None, ""), ("", "x"), ("abab", "abba"), ("abab", "abba"), ("é😀", "é😀")]
    results = fingerprint_documents(
        add_conflicting_columns(table(spark, TEXT_PAIR_SCHEMA, rows)),
        {"other": "other"},
    )
    empty, disjoint, overlapping, duplicate, identical = results.collect()
    assert (empty.fingerprint, empty.other_fingerprint, empty.near_other) == ("", "", 1)
    assert (disjoint.near_other, identical.near_other) == (0, 1)
    assert overlapping == duplicate and overlapping.near_other == pytest.approx(
        jaccard("abab", "abba")
    )
    assert overlapping.key == "extra key"
    assert fingerprint_documents(table(spark, TEXT_PAIR_SCHEMA, [])).isEmpty()


def test_long_text_uses_single_phrase_dictionary(spark):
    text = generate_text(1, 20_000) * 45
    actual = (
        table(spark, TEXT_PAIR_SCHEMA, [(text, None)])
        .select(phrase_fingerprint("text"))
        .first()[0]
    )
    assert len(text) > 5_000_000 and actual == reference_fingerprint(text)


def test_query_fingerprints_every_document(spark, delivered_dir):
    texts = (
        read_table(spark, delivered_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    assert_same_rows(document_fingerprints(spark, delivered_dir), expected)
