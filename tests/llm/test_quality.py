"""Tests for the quality classifier trained with positive-unlabeled (PU) learning."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import corpus
from matinee.llm.quality import (
    _sigmoid_loss,
    filter_by_quality,
    fit_non_negative_risk,
    train_quality_model,
)
from matinee.llm.queries import (
    compute_document_styles,
    select_high_quality_documents,
    train_quality_model_with_holdout,
    quality_scores,
    read_table,
)
from matinee.llm.style import _PRIOR_TEXT, compute_style_features, style_vector
from matinee.llm.wording import train_ngram_model, compute_ngram_rarity
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def generate_corrupted_text(seed: int, num_words: int = 150) -> str:
    """Generate test text deliberately corrupted with HTML tags, numbers or repeated words."""
    pattern = ("<td>{}</td>", "{} 4096", "{0}\n{0}\n")[seed % 3]
    return " ".join(map(pattern.format, generate_text(seed, num_words).split()))


def create_examples_df(spark, rows):
    docs = add_conflicting_columns(
        table(spark, f"{DOCUMENT_SCHEMA}, trusted boolean", rows)
    )
    return docs.withColumn("style", style_vector("text"))


@pytest.mark.parametrize("block_bytes", [1, 333, 1 << 20])
def test_repetition_is_counted_across_block_boundaries(monkeypatch, block_bytes):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", block_bytes)
    text = (
        "".join(f"{generate_text(seed, 30)}\n" for seed in range(20)) * 2 + "ta ta ta"
    ).encode()
    text_with_prior = _PRIOR_TEXT + b"\n" + text
    lines = text_with_prior.split(b"\n")
    words = text_with_prior.split()
    expected = [
        text_with_prior.count(b".") / len(text_with_prior),
        sum(len(line) for n, line in enumerate(lines) if line in lines[:n])
        / len(text_with_prior),
        sum(word in words[n - 1 : n] for n, word in enumerate(words)) / len(words),
        sum(word in words[n - n % 50 : n] for n, word in enumerate(words)) / len(words),
    ]
    assert list(compute_style_features(text)[[5, 13, -2, -1]] ** 2) == pytest.approx(
        expected, rel=1e-5
    )


def test_gradient_matches_finite_differences_and_fit_reduces_pu_risk():
    rng = np.random.default_rng(0)
    positives = np.c_[rng.normal(1, 1, (300, 3)), np.ones(300)]
    unlabeled = np.c_[
        rng.normal(np.repeat([1, -1], [360, 240])[:, None], 1, (600, 3)), np.ones(600)
    ]

    def loss(features, theta, label):
        return np.mean(1 / (1 + np.exp(label * features @ theta)))

    def risk(theta):
        negative_risk = max(
            0, loss(unlabeled, theta, -1) - 0.6 * loss(positives, theta, -1)
        )
        l2_penalty = (
            0.1
            / np.sqrt(len(positives))
            * np.sum((theta * positives.std(axis=0)) ** 2)
            / 2
        )
        return 0.6 * loss(positives, theta, 1) + negative_risk + l2_penalty

    for label, theta in zip((1, -1), rng.normal(size=(2, 4))):
        steps = 1e-6 * np.eye(4)
        numerical_gradient = [
            (loss(positives, theta + s, label) - loss(positives, theta - s, label))
            / 2e-6
            for s in steps
        ]
        actual_loss, gradient = _sigmoid_loss(positives, theta, label)
        assert [actual_loss, *gradient] == pytest.approx(
            [loss(positives, theta, label), *numerical_gradient], abs=1e-7
        )
    model = fit_non_negative_risk(positives[:, :3], unlabeled[:, :3], 0.6)
    assert risk(np.r_[model.weights, model.bias]) < min(
        map(risk, rng.normal(0, 2, (500, 4)))
    )


@pytest.mark.parametrize("good, bad", [(800, 200), (300, 700)])
def test_estimates_class_prior_and_classifies_unseen_texts(spark, good, bad):
    rows = [(i, generate_text(i, 150), i % 2 == 0 or None) for i in range(good)]
    rows += [(-i, generate_corrupted_text(i), False) for i in range(bad)] + [
        (None, None, True)
    ]
    model = train_quality_model(create_examples_df(spark, rows), max_examples=600)
    assert model.prior == pytest.approx(good / (good + bad), abs=0.05)
    unseen = [
        (
            i,
            (
                generate_text(5000 + i, 150)
                if i < 100
                else generate_corrupted_text(5000 + i)
            ),
        )
        for i in range(200)
    ]
    retained_ids = {
        row.doc_id
        for row in filter_by_quality(
            table(spark, DOCUMENT_SCHEMA, unseen), model
        ).collect()
    }
    assert len(retained_ids ^ set(range(100))) <= 6

    mostly_corrupted_text = generate_text(1, 2000) + generate_corrupted_text(0, 100_000)
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, mostly_corrupted_text),
        (None, generate_text(2, 150)),
        (None, generate_text(2, 150)),
    ]
    docs = add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, edge_case_rows))
    assert filter_by_quality(docs, model).collect() == docs.collect()[4:]


@pytest.mark.parametrize(
    "rows", [[], [(1, "Plain words.", False)], [(1, "Plain words.", True)] * 3]
)
def test_retains_text_when_training_data_is_degenerate(spark, rows):
    model = train_quality_model(create_examples_df(spark, rows))
    assert (
        filter_by_quality(
            table(spark, DOCUMENT_SCHEMA, [(1, "Plain words.")]), model
        ).count()
        == 1
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = quality_scores(spark, data_dir)
    rows = (
        scores.join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for quality, min_recall in ((1, 0.97), (0, 0.9)):
        is_correct = [
            row.predicted == quality for row in rows if row.quality == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, delivered_dir):
    styles = compute_document_styles(read_table(spark, delivered_dir, "documents"))
    labels = read_table(spark, delivered_dir, "labels")
    flipped = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    assert train_quality_model_with_holdout(
        styles, labels
    ) == train_quality_model_with_holdout(styles, labels.withColumn("quality", flipped))


def reference_hash_buckets(text: str | None) -> list[list[int]]:
    data = (text or "").encode()
    multiplier = 0x9E3779B1
    trigrams = [int.from_bytes(data[i : i + 3], "little") for i in range(len(data) - 2)]
    words = [zlib.crc32(word) for word in data.lower().split()]
    bigrams = [first * multiplier + second for first, second in pairwise(words)]
    return [
        [code * multiplier % 2**32 >> 16 for code in codes]
        for codes in (trigrams, words, bigrams)
    ]


@pytest.mark.parametrize("block_bytes", [1, 37, 1 << 20])
def test_ngram_rarity_matches_reference_counts(spark, monkeypatch, block_bytes):
    texts = [generate_text(seed, 200) for seed in range(30)] + [
        None,
        "",
        "é",
        generate_text(0, 200),
    ]
    docs = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts))
    ).repartition(3)
    ngram_model = train_ngram_model(docs)
    counts = [
        Counter(b for text in texts for b in reference_hash_buckets(text)[ngram_type])
        for ngram_type in range(3)
    ]
    monkeypatch.setattr(corpus, "BLOCK_BYTES", block_bytes)
    for text in (
        generate_text(99, 80),
        "zzq Xkcd é. wvv Qq! pft Brr. Hm.\nok",
        "a",
        "",
    ):
        expected = []
        for histogram, buckets, smoothing in zip(
            counts, reference_hash_buckets(text), (120, 20, 20)
        ):
            entropy = -sum(
                n / histogram.total() * math.log(n / histogram.total())
                for n in histogram.values()
            )
            excess_surprisal = sum(
                -math.log(max(histogram[b], 1) / histogram.total()) - entropy
                for b in buckets
            )
            expected.append(max(0, excess_surprisal / (len(buckets) + smoothing) / 2))
        patterns = (r"[.!?][ \n][A-Z]", r"[.!?][ \n][a-z]", r"[a-z][ \n][A-Z]")
        valid_count, *invalid_counts = (
            len(re.findall(pattern, text)) for pattern in patterns
        )
        expected += [
            max(0, count - 1) / (count + valid_count + 1) for count in invalid_counts
        ]
        assert list(compute_ngram_rarity(text.encode(), ngram_model)) == pytest.approx(
            expected, abs=1e-4
        )


def test_gibberish_and_shuffled_words_are_rejected(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.01"), t) for t in ("documents", "labels")
    )
    ngram_model = train_ngram_model(docs)
    model = train_quality_model_with_holdout(compute_document_styles(docs), labels)
    held_out = docs.join(labels, "doc_id").filter(
        "quality = 1 AND crc32(string(doc_id)) % 4 = 2"
    )
    clean_texts = sorted(row.text for row in held_out.collect())
    rng = random.Random(0)

    # High-quality texts are deliberately corrupted for this test.
    def randomize_letters(alphabet: str) -> list[str]:
        return [
            re.sub("[a-z]", lambda _: rng.choice(alphabet), text)
            for text in clean_texts
        ]

    shuffled = [
        " ".join(rng.sample(words, len(words))) for words in map(str.split, clean_texts)
    ]
    for texts in (
        randomize_letters("bcdfghjklmnpqrstvwxz"),
        randomize_letters("etaoinshrdlu"),
        shuffled,
    ):
        retained_docs = filter_by_quality(
            table(spark, DOCUMENT_SCHEMA, enumerate(texts)), model, ngram_model
        )
        assert retained_docs.count() <= 0.05 * len(texts)


def test_drops_only_blank_documents_when_labels_are_empty(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, generate_text(3, 300_000)),
        (None, "Words."),
        (None, "Words."),
    ]
    docs = add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "vectors", F.lit(1)
    )
    labels = table(spark, "doc_id long, quality int", [])
    assert_same_rows(select_high_quality_documents(docs, labels), docs.collect()[2:])
    assert select_high_quality_documents(docs.limit(0), labels).isEmpty()
