"""Test the PPM model against a reference implementation and check its held-out accuracy."""

from __future__ import annotations

import math
import re
import statistics
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from matinee.llm.language import (
    calibrate_language_model,
    code_lengths,
    filter_by_language,
    identify_language,
    sample_labelled_texts,
    train_language_model,
)
from matinee.llm.queries import (
    language_predictions,
    train_language_model_with_holdout,
    read_table,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import limit_task_rows

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ta ri mo ne lu ka so",
    "bb": "sch ö ung ein ta ber",
    "cc": "жи на ко ло ta",
}
TRAINING_ROWS = [
    (lang, generate_text(i, 60, syllables))
    for lang, syllables in SYLLABLES.items()
    for i in range(5)
]


def grams(text: str, order: int) -> list[bytes]:
    data = b"\xff" * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", f" {text}".lower().encode()
    )
    return [data[end - order : end + 1] for end in range(order, len(data))]


def reference_trees(labelled_rows: list[tuple], order: int) -> dict[str, dict]:
    trees = defaultdict(lambda: defaultdict(Counter))
    for lang, text in set(labelled_rows):
        for ngram, count in Counter(grams(text, order)).items():
            for start in range(order + 1):
                trees[lang][ngram[start:-1]][ngram[-1]] += count
    return trees


def reference_code_length(tree: dict, text: str, order: int) -> float:
    bits = 0.0
    for ngram in grams(text, order):
        excluded = set()
        for counts in filter(
            None, (tree[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits -= math.log2(counts.get(ngram[-1], len(counts)) / total)
            if ngram[-1] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no language"), ("dd", None), ("dd", "123")]
    return train_language_model(
        add_conflicting_columns(
            table(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows)
        )
    )


@pytest.mark.parametrize("order", [4, 3, 0])
def test_code_lengths_match_reference(spark, order):
    model = train_language_model(
        table(spark, LABELLED_SCHEMA, TRAINING_ROWS + TRAINING_ROWS[:2]), order=order
    )
    trees = reference_trees(TRAINING_ROWS, order)
    texts = [generate_text(9, 40, syllables) for syllables in SYLLABLES.values()] + [
        "x",
        "Quiz 12 😀 tari!",
    ]
    bits, ngram_counts = code_lengths(pa.array(texts), model)
    assert list(ngram_counts) == [len(grams(text, order)) for text in texts]
    for actual, lang in zip(bits, sorted(trees), strict=True):
        assert list(actual) == pytest.approx(
            [reference_code_length(trees[lang], t, order) for t in texts]
        )


def test_samples_whole_texts_with_per_language_budget(spark):
    rows = [("aa", f"{generate_text(seed, 30):.100}") for seed in range(200)] + [
        ("bb", "rare")
    ] * 50
    sample = sample_labelled_texts(table(spark, LABELLED_SCHEMA, rows), 1900).collect()
    assert Counter(lang for lang, _ in sample) == {"aa": 10, "bb": 1} and set(
        sample
    ) <= set(rows)


def test_drops_unknown_languages_in_known_script(spark, delivered_dir):
    # Synthetic sentences in Finnish, Indonesian and Italian.
    unknown_lang_texts = [
        "Kesällä käymme usein järven rannalla uimassa ja syömme yhdessä tuoretta kalaa illalla.",
        "Setiap pagi kami pergi ke pasar untuk membeli sayur dan buah yang masih segar sekali.",
        "Ogni mattina andiamo al mercato vicino alla piazza per comprare frutta e verdura fresca.",
    ]
    docs_df = read_table(spark, delivered_dir, "documents")
    model = calibrate_language_model(
        train_language_model(docs_df.filter("doc_id % 2 = 0")),
        docs_df.filter("doc_id % 2 = 1"),
    )
    assert filter_by_language(
        table(spark, DOCUMENT_SCHEMA, enumerate(unknown_lang_texts)), model
    ).isEmpty()
    assert filter_by_language(docs_df, model).count() >= 0.99 * docs_df.count()


def test_calibration_uses_all_distinct_held_out_texts(spark, model):
    # Synthetic text, with over 3 MB in the first language.
    texts = {
        "aa": [
            generate_text(seed, 40, SYLLABLES["aa"]).ljust(30_000)
            for seed in range(10, 120)
        ],
        "bb": [generate_text(seed, 40, SYLLABLES["bb"]) for seed in range(10, 15)],
    }
    rows = [(lang, text) for lang, lang_texts in texts.items() for text in lang_texts]
    rows += [rows[-1]] * 9 + [
        ("cc", texts["bb"][0]),
        ("aa", None),
        (None, "no language"),
    ]
    with limit_task_rows(spark, 32):
        limits = calibrate_language_model(
            model, table(spark, LABELLED_SCHEMA, rows), margin=1.0
        ).limits
    lengths_by_lang = {
        lang: code_lengths(pa.array(lang_texts), model)
        for lang, lang_texts in texts.items()
    }
    expected = {
        lang: statistics.median(bits.min(axis=0) / n)
        for lang, (bits, n) in lengths_by_lang.items()
    }
    assert limits == pytest.approx(
        {lang: rate + 1 for lang, rate in expected.items()}, rel=1e-9
    )


def test_handles_edge_case_rows(spark, model):
    mostly_bb = generate_text(1, 60_000, SYLLABLES["aa"]) + generate_text(
        2, 200_000, SYLLABLES["bb"]
    )
    short_text = generate_text(3, 9, SYLLABLES["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, mostly_bb),
        (None, short_text),
        (None, short_text),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (5, "日本語の文章です")])
    )
    predictions = [
        row[0] for row in docs_df.select(identify_language("text", model)).collect()
    ]
    assert list(model.trees) == ["aa", "bb", "cc"]
    assert [p.lang_pred for p in predictions[:-1]] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "cc",
    ]
    assert [round(p.score, 3) for p in predictions[:-1]] == [0, 0, 0, 1, 1, 1]
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[3:6]
    assert filter_by_language(docs_df, model, languages=["cc"]).count() == 2


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = table(
        spark, LABELLED_SCHEMA, [("y", "same words"), ("x", "same words")]
    )
    prediction = same_text_df.select(
        identify_language("text", train_language_model(same_text_df))
    ).first()[0]
    assert (prediction.lang_pred, prediction.score) == ("x", 0.5)


def test_returns_undetermined_for_untrained_model_or_null_text(spark, model):
    untrained_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    for text, language_model in (("words", untrained_model), (None, model)):
        docs_df = table(spark, DOCUMENT_SCHEMA, [(1, text)])
        assert (
            docs_df.select(identify_language("text", language_model))
            .first()[0]
            .lang_pred
            == "und"
        )


def test_held_out_documents_are_classified_and_excluded_from_training(
    spark, delivered_dir
):
    docs_df = read_table(spark, delivered_dir, "documents")
    held_out_df = docs_df.join(
        language_predictions(spark, delivered_dir), "doc_id"
    ).filter("held_out")
    rows = held_out_df.select("doc_id", "lang", "text", "lang_pred").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows) > 0
    training_rows = [
        r for r in docs_df.collect() if zlib.crc32(str(r.doc_id).encode()) % 3 != 1
    ]
    trees = reference_trees([(row.lang, row.text) for row in training_rows], 4)
    for row in sorted(rows, key=lambda row: len(row.text))[:15]:
        assert row.lang_pred == min(
            trees, key=lambda lang: reference_code_length(trees[lang], row.text, 4)
        )
    held_out_only_df = table(
        spark, f"doc_id long, {LABELLED_SCHEMA}", [row[:3] for row in rows]
    )
    assert not train_language_model_with_holdout(held_out_only_df).trees
