"""Quality rules based on simple counts and histogram distances to per-language references.

Each document has two histograms: one over character classes and one over a language's common words.
Each is compared with that language's reference using the Jensen-Shannon distance, which ranges from
0 (identical distributions) to 1 (disjoint). Short documents have two safeguards: the threshold is
widened to account for sampling noise, and a check is skipped below a minimum length.

Only built-in Spark expressions are used. Words are split on ASCII whitespace and are not
normalized, so capitalization and attached symbols count against a document.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.llm.corpus import clean_text
from matinee.operators.groups import top_k_per_key
from matinee.sources.scratch import materialize

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# Caps the number of references, which are collected to the driver and become literals in the plan.
MAX_LANGUAGES = 1024

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# The first two character classes are non-uppercase letters and ASCII whitespace.
# The rarer classes come next, followed by a catch-all class for everything else.
_PLAIN_CHARACTERS = r"a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARER_CLASSES = (SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:", "!?")

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


class DistanceLimits(NamedTuple):
    """Maximum distances for long documents, and the minimum lengths at which the checks apply."""

    character_distance: float = 0.25
    word_distance: float = 0.2
    min_characters: int = 100
    min_words: int = 50


class LanguageReference(NamedTuple):
    """A language's character class and common word distributions; other words share a final bin."""

    lang: str
    characters: list[float]
    common: list[str]
    words: list[float]


def evaluate_documents(
    docs: DataFrame,
    limits: DistanceLimits = DistanceLimits(),
    *,
    common_words: int = 24,
    min_reference_documents: int = 10,
) -> DataFrame:
    """Evaluate each row's ``text`` against per-``lang`` references fitted on the whole input.

    Returns ``doc_id``, the ``BASE_COLUMNS`` from ``profile_documents`` and the columns added by
    ``apply_references``. There is one output row per input row, regardless of id, so empty input
    gives empty output. Null text is treated as empty. Rows with a null language are evaluated but
    not used for fitting.
    """
    vocabulary = most_common_words(docs, common_words)
    profiles = materialize(profile_documents(docs, vocabulary))
    references = fit_references(profiles, vocabulary, limits, min_reference_documents)
    evaluated_df = apply_references(profiles, references, limits)
    return evaluated_df.select(
        "doc_id",
        *BASE_COLUMNS,
        "kept",
        "reference_lang",
        "character_distance",
        "word_distance",
    )


def most_common_words(docs: DataFrame, count: int) -> dict[str, list[str]]:
    """Return the top ``count`` words per ``lang``, ranked by document frequency then code point."""
    doc_frequency_df = (
        docs.filter(F.isnotnull("lang"))
        .select(
            F.col("lang").cast("string"),
            F.explode(F.array_distinct(_split_words(clean_text("text")))),
        )
        .toDF("lang", "word")
        .groupBy("lang", "word")
        .count()
    )
    top_words_df = top_k_per_key(
        doc_frequency_df, "lang", [F.desc("count"), "word"], count
    )
    vocabulary_df = top_words_df.groupBy("lang").agg(
        F.sort_array(F.collect_list("word"))
    )
    languages = vocabulary_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"There can be references for at most {MAX_LANGUAGES} languages"
        )
    return dict(languages)


def profile_documents(docs: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Return ``doc_id``, ``lang``, both histograms and basic counts for each document's full text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated 8-gram. ``base_failed`` is true if there are fewer than 20
    words or more than 30% of them are repeated.
    """
    common_words = sorted({word for words in vocabulary.values() for word in words})
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    tokenized_df = (
        docs.select(
            "doc_id", F.col("lang").cast("string"), clean_text("text").alias("text")
        )
        .withColumns(
            {
                "words": _split_words(F.col("text")),
                "lines": lines,
                "rare": F.regexp_replace(
                    F.regexp_replace("text", "[a-z ]+", ""),
                    f"[{_PLAIN_CHARACTERS}]+",
                    "",
                ),
            }
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "words")).cast("long"),
                "known": F.sort_array(
                    F.filter("words", lambda word: word.isin(common_words))
                ),
                "rare_counts": F.array(
                    *(F.regexp_count("rare", F.lit(f"[{c}]")) for c in _RARER_CLASSES)
                ),
            }
        )
    )
    rare_chars = F.length("rare")
    word_chars = F.col("word_chars")
    character_counts = F.concat(
        F.array(word_chars - rare_chars, F.length("text") - word_chars),
        "rare_counts",
        F.array(rare_chars - _array_sum("rare_counts").cast("long")),
    )
    profiles = _with_repeat_word_count(tokenized_df).select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        F.col("rare_counts")[0].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        character_counts.alias("character_counts"),
        _run_lengths(F.col("known")).alias("word_counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _array_indices(values: Column | str) -> Column:
    return F.slice(F.sequence(F.lit(0), F.size(values)), 1, F.size(values))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), func)[0]


def _run_lengths(sorted_values: Column) -> Column:
    """Return a map from each value in a sorted array to its number of occurrences."""

    def to_count_map(ends: Column) -> Column:
        lengths = F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        )
        return F.map_from_arrays(
            F.transform(ends, lambda end: sorted_values[end]), lengths
        )

    ends = F.filter(
        _array_indices(sorted_values),
        lambda i: ~sorted_values[i].eqNullSafe(F.get(sorted_values, i + 1)),
    )
    return _evaluate_once(ends, to_count_map)


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by a repeated n-gram.

    Hashing three words of each n-gram rules out most non-duplicates; n-grams with equal hashes are
    compared in full. Each step is a separate column because expressions inside a lambda are
    interpreted rather than code-generated.
    """
    words, hashes, sorted_hashes, packed_hashes = map(
        F.col, ("words", "keys", "ordered", "placed")
    )

    def hash_ngram(start: Column) -> Column:
        return F.hash(words[start], words[start + 3], words[start + (WINDOW_WORDS - 1)])

    def unpack_start(index: Column) -> Column:
        return packed_hashes[index].bitwiseAND(0xFFFFFFFF).cast("int") + 1

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.text.isin(
                F.get(ngrams, index - 1).text, F.get(ngrams, index + 1).text
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        size = F.lit(WINDOW_WORDS)
        return _array_sum(
            F.transform(
                repeat_starts,
                lambda start, i: F.least(F.get(repeat_starts, i + 1) - start, size),
            )
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    has_duplicate_hash = F.size(F.array_distinct(hashes)) < F.size(hashes)
    hashes_with_starts = F.transform(
        hashes, lambda h, start: F.shiftleft(h.cast("long"), 32) + start
    )
    match_indices = F.filter(
        F.sequence(F.lit(1), F.size(sorted_hashes) - 1),
        lambda i: sorted_hashes[i] == sorted_hashes[i - 1],
    )
    candidate_starts = F.flatten(
        F.transform(
            match_indices, lambda i: F.array(unpack_start(i - 1), unpack_start(i))
        )
    )
    ngrams = F.sort_array(F.transform(F.array_distinct(candidate_starts), build_ngram))
    repeat_count = F.when(
        sorted_hashes.isNotNull(),
        _evaluate_once(_evaluate_once(ngrams, find_repeat_starts), count_covered_words),
    )
    return (
        df.withColumn(
            "keys",
            F.when(F.size(words) > WINDOW_WORDS, F.transform(starts, hash_ngram)),
        )
        .withColumn("ordered", F.when(has_duplicate_hash, F.sort_array(hashes)))
        .withColumn(
            "placed",
            F.when(sorted_hashes.isNotNull(), F.sort_array(hashes_with_starts)),
        )
        .withColumn("n_repeat_words", coalesce_zero(repeat_count).cast("long"))
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays."""

    def kl_term(prob: Column, prob_sum: Column) -> Column:
        return F.when(prob > 0, prob * F.log2(2 * prob / prob_sum)).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, p + q) + kl_term(q, p + q))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _character_shares() -> Column:
    return F.transform(
        "character_counts", lambda count: F.try_divide(count, _character_count())
    )


def _character_count() -> Column:
    return F.col("word_chars") + F.col("character_counts")[1]


def _word_shares(common_words: Column) -> Column:
    def normalize(counts: Column) -> Column:
        histogram = F.concat(counts, F.array(F.col("n_words") - _array_sum(counts)))
        return F.transform(histogram, lambda count: F.try_divide(count, "n_words"))

    return _evaluate_once(
        F.transform(
            common_words,
            lambda word: coalesce_zero(F.try_element_at("word_counts", word)),
        ),
        normalize,
    )


def _adjusted_limit(limit: float, num_bins: Column, sample_size: Column) -> Column:
    """Widen the limit by twice the divergence expected from sampling noise at this sample size."""
    expected_divergence = F.try_divide(num_bins - 1, 8 * math.log(2) * sample_size)
    return F.sqrt(limit**2 + 2 * expected_divergence)


def _pool_common_shares(shares: Column) -> Column:
    """Collapse a word distribution into two bins: common words and all other words."""
    other_share = F.element_at(shares, -1)
    return F.array(1 - other_share, other_share)


def _compare_to_reference(reference: Column, limits: DistanceLimits) -> Column:
    """Return a struct of a row's ``strain``, its two distances and the reference's language.

    ``strain`` is the largest ratio of distance to limit, so a value above 1 means a failed check.

    Short documents are too sparse for the per-word histogram to be informative, so common words are
    also checked as one pooled bin. The pooled distance never exceeds the per-word distance, but it
    has far less sampling noise.
    """

    def compute_distances(word_shares: Column) -> Column:
        return F.struct(
            jensen_shannon_distance(_character_shares(), reference.characters).alias(
                "characters"
            ),
            jensen_shannon_distance(word_shares, reference.words).alias("words"),
            jensen_shannon_distance(
                _pool_common_shares(word_shares), _pool_common_shares(reference.words)
            ).alias("pooled"),
        )

    def compare_to_limits(distances: Column) -> Column:
        num_words = F.when(F.col("n_words") >= limits.min_words, F.col("n_words"))
        num_chars = F.when(
            _character_count() >= limits.min_characters, _character_count()
        )
        num_classes = F.size(reference.characters)
        max_ratio = F.greatest(
            distances.characters
            / _adjusted_limit(limits.character_distance, num_classes, num_chars),
            distances.words
            / _adjusted_limit(limits.word_distance, F.size(reference.words), num_words),
            distances.pooled
            / _adjusted_limit(limits.word_distance, F.lit(2), num_words),
            F.lit(0.0),
        )
        return F.struct(
            max_ratio.alias("strain"),
            distances.words.alias("word_distance"),
            distances.characters.alias("character_distance"),
            reference.lang.alias("reference_lang"),
        )

    return _evaluate_once(
        _evaluate_once(_word_shares(reference.common), compute_distances),
        compare_to_limits,
    )


def _references_literal(references: list[LanguageReference]) -> Column:
    schema = "lang: string, characters: array<double>, common: array<string>, words: array<double>"
    return F.from_json(
        F.lit(json.dumps([r._asdict() for r in references])), f"array<struct<{schema}>>"
    )


def _compare_to_own_language(
    references: list[LanguageReference], limits: DistanceLimits
) -> Column:
    matches = F.filter(
        _references_literal(references),
        lambda reference: reference.lang == F.col("lang"),
    )
    return F.get(
        F.transform(
            matches, lambda reference: _compare_to_reference(reference, limits)
        ),
        0,
    )


def fit_references(
    profiles: DataFrame,
    vocabulary: dict[str, list[str]],
    limits: DistanceLimits,
    min_documents: int,
) -> list[LanguageReference]:
    """Fit mean distributions for languages with at least ``min_documents`` passing the base rules.

    Documents are weighted equally. A second pass recomputes the means using only documents within
    the limits, so that low-quality outliers do not bias the references.
    """
    words_by_lang = F.from_json(
        F.lit(json.dumps(vocabulary)), "map<string, array<string>>"
    )
    shares = F.concat(
        _character_shares(), _word_shares(F.try_element_at(words_by_lang, "lang"))
    )

    def fit_means(df: DataFrame) -> dict[str, LanguageReference]:
        grouped_bins = df.select(
            "lang", F.posexplode(shares).alias("bin", "share")
        ).groupBy("lang", "bin")
        means_df = grouped_bins.agg(
            F.round(F.avg("share"), 9), F.count("*").alias("texts")
        )
        shares_by_lang = defaultdict(list)
        for lang, _, share, _ in sorted(
            means_df.filter(F.col("texts") >= min_documents).collect()
        ):
            shares_by_lang[lang].append(share)
        num_classes = len(_RARER_CLASSES) + 3
        return {
            lang: LanguageReference(
                lang, values[:num_classes], vocabulary[lang], values[num_classes:]
            )
            for lang, values in shares_by_lang.items()
        }

    valid_df = profiles.filter(F.isnotnull("lang") & ~F.col("base_failed"))
    initial_references = fit_means(valid_df)
    inliers_df = valid_df.filter(
        _compare_to_own_language(list(initial_references.values()), limits).strain <= 1
    )
    return list((initial_references | fit_means(inliers_df)).values())


def apply_references(
    profiles: DataFrame, references: list[LanguageReference], limits: DistanceLimits
) -> DataFrame:
    """Add ``kept``, ``reference_lang``, ``character_distance`` and ``word_distance``.

    A document is kept if it passes the base rules and is within the limits for its own language or,
    failing that, the nearest one, so a wrong language label is not penalized. Without references,
    only the base rules apply and the other three columns are null. They are also null for documents
    with no words.
    """
    nearest_match = F.array_min(
        F.transform(
            _references_literal(references),
            lambda reference: _compare_to_reference(reference, limits),
        )
    )
    own_lang_match = _compare_to_own_language(references, limits)
    selected_match = _evaluate_once(
        own_lang_match,
        lambda result: F.when(result.strain <= 1, result).otherwise(nearest_match),
    )
    compared_df = profiles.withColumn(
        "nearest", F.when(F.col("n_words") > 0, selected_match)
    )
    passes_rules = ~F.col("base_failed") & (coalesce_zero("nearest.strain") <= 1)
    return compared_df.select(
        *profiles.columns, passes_rules.alias("kept"), "nearest.*"
    ).drop("strain")
