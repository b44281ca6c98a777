"""Tests for the quality rules against a pure-Python reference. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from matinee.llm.queries import read_table, rule_verdicts
from matinee.llm.rules import (
    BASE_COLUMNS,
    DistanceLimits,
    LanguageReference,
    apply_references,
    evaluate_documents,
    fit_references,
    most_common_words,
    profile_documents,
)
from tests.llm.support import add_conflicting_columns, generate_text, table
from tests.support import assert_same_rows, written_plans

LABELLED_SCHEMA = "doc_id long, lang string, text string"
OTHER_SYLLABLES = "zé bu çi ög wa"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def reference_frequencies(
    text: str, common_words: list[str]
) -> tuple[list[float], list[float]]:
    predicates = [
        str.islower,
        " \t\n\v\f\r".__contains__,
        "#*$%&|<>".__contains__,
        str.isupper,
        str.isdigit,
        ".,;:".__contains__,
        "!?".__contains__,
    ]
    class_counts = Counter(
        next((n for n, predicate in enumerate(predicates) if predicate(c)), 7)
        for c in text
    )
    word_counts = Counter(
        word if word in common_words else None for word in split_words(text)
    )
    return [class_counts[n] / len(text) for n in range(8)], [
        word_counts[w] / word_counts.total() for w in [*common_words, None]
    ]


def reference_js_distance(left: list[float], right: list[float]) -> float:
    def entropy(distribution):
        return -sum(p * math.log2(p) for p in distribution if p)

    mixture = [(p + q) / 2 for p, q in zip(left, right, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(left) + entropy(right)) / 2)


def test_base_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b ", "\n", " \r\n", "😀 <é>\x0b"]
    texts = [
        None,
        "",
        " \n\n \n",
        "a " * 8,
        "a " * 9,
        "x\n" * 3 + "x\r\n",
        "\x85\x1f\x00",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(60)]
    texts += [
        generate_text(1, 60_000) + "\n" + generate_text(1, 9_000),
        "ab " * 100_000,
        "x" * 2_000_000,
    ]
    rows = [(n, [None, "xx"][n % 2], text) for n, text in enumerate(texts)]
    rows += [(None, "xx", texts[9]), rows[8], rows[8]]
    results = evaluate_documents(
        add_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, _, text in rows]
    assert_same_rows(results.select("doc_id", *BASE_COLUMNS), expected)
    assert results.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_language_references_and_distances_match_pure_python(spark):
    texts = [generate_text(seed, 200) + " 42! (#1)" * (seed % 2) for seed in range(12)]
    uppercase_text = generate_text(99, 200).upper().replace(" ", "!! ")
    docs = table(
        spark,
        LABELLED_SCHEMA,
        [(n, "xx", text) for n, text in enumerate([*texts, uppercase_text])],
    )
    vocabulary = most_common_words(docs, 6)
    doc_frequency = Counter(word for text in texts for word in set(split_words(text)))
    assert vocabulary == {
        "xx": sorted(
            sorted(doc_frequency, key=lambda word: (-doc_frequency[word], word))[:6]
        )
    }

    profiles = profile_documents(docs, vocabulary)
    (reference,) = fit_references(profiles, vocabulary, DistanceLimits(), 10)
    frequencies = [
        reference_frequencies(text, reference.common)
        for text in [*texts, uppercase_text]
    ]
    for fitted, per_document in zip(
        (reference.characters, reference.words), zip(*frequencies[:-1])
    ):
        assert fitted == pytest.approx(
            [sum(values) / 12 for values in zip(*per_document)], abs=1e-8
        )
    for row in apply_references(profiles, [reference], DistanceLimits()).collect():
        char_frequencies, word_frequencies = frequencies[row.doc_id]
        assert row.character_distance == pytest.approx(
            reference_js_distance(char_frequencies, reference.characters)
        )
        assert row.word_distance == pytest.approx(
            reference_js_distance(word_frequencies, reference.words)
        )
        assert row.kept == (row.doc_id < 12)


def test_rejects_junk_but_retains_short_and_mislabelled_texts(spark):
    corpus = [(n, "xx", generate_text(n, 300)) for n in range(20)]
    corpus += [(n, "yy", generate_text(n, 300, OTHER_SYLLABLES)) for n in range(20, 40)]
    valid_texts = {
        "yy": generate_text(50, 300, OTHER_SYLLABLES),
        "xx": generate_text(51, 22),
    }
    junk_texts = [
        generate_text(52, 300).replace(" ", "### "),
        generate_text(53, 300).upper(),
        " ".join(map(str, range(99))),
    ]
    junk_texts.append(generate_text(54, 900, "qx zk vb wj hh"))
    extra_rows = [
        (100 + n, "xx", text)
        for n, text in enumerate([*valid_texts.values(), *junk_texts])
    ]
    results = {
        row.doc_id: row
        for row in evaluate_documents(
            table(spark, LABELLED_SCHEMA, corpus + extra_rows)
        ).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        102,
        103,
        104,
        105,
    }
    assert not any(row.base_failed for row in results.values())
    assert results[100].reference_lang == "yy"


def test_distance_check_is_skipped_below_minimum_length(spark):
    reference = LanguageReference(
        "xx", [0.8, 0.2, 0, 0, 0, 0, 0, 0], ["the"], [0.9, 0.1]
    )
    rows = [
        (
            n,
            "xx",
            " ".join("abcdefgh"[i // 8] + "abcdefgh"[i % 8] * 3 for i in range(n)),
        )
        for n in (49, 50)
    ]
    profiles = profile_documents(
        table(spark, LABELLED_SCHEMA, rows), {"xx": reference.common}
    )
    results = apply_references(profiles, [reference], DistanceLimits()).select(
        "doc_id", "kept"
    )
    assert_same_rows(results, [(49, True), (50, False)])


def test_only_base_rules_apply_without_references(spark):
    assert evaluate_documents(table(spark, LABELLED_SCHEMA, [])).isEmpty()
    results = evaluate_documents(
        table(
            spark, LABELLED_SCHEMA, [(1, None, generate_text(1, 30)), (2, None, "few")]
        )
    )
    assert_same_rows(
        results.select("doc_id", "kept", "reference_lang"),
        [(1, True, None), (2, False, None)],
    )


def test_query_agrees_with_labels_and_uses_no_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with written_plans(spark) as plans:
        results = rule_verdicts(spark, data_dir)
        results.write.format("noop").mode("append").save()
    assert not any(re.search("Python|InArrow|InPandas", plan.text) for plan in plans)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in texts]
    assert_same_rows(results.select("doc_id", *BASE_COLUMNS), expected)
    labelled = results.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled.collect())
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
