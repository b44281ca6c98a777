"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in its longest known context; if it
was never seen there, an escape backs off to the next shorter one. Escapes follow method C, with
exclusion of the bytes that the longer context has ruled out. The statistics are frozen after
training, and a text is assigned to the language that encodes it in the fewest bits.

The whole text is encoded after normalization: it is lowercased and prefixed with a space, and each
run of non-letter ASCII characters is collapsed to one space.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import clean_text, limit_arrow_batch_size
from matinee.operators.joins import skew_join, semi_join
from matinee.operators.running import with_running_aggregates
from matinee.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 4
MAX_LANGUAGES = 1024

# A text may exceed its limit by this many bits, so a short text is not rejected for one unusual name.
SPARE_BITS = 64

_CHUNK_BYTES = 1 << 20

# An n-gram (a context plus its byte) takes up to 40 bits. The row index is packed into the bits
# below it so that both are sorted together.
_TAG_BITS = 23

# UTF-8 never uses this byte, so it can pad the contexts at the start of a text.
_PAD_BYTE = 0xFF
_PADDING = bytes([_PAD_BYTE]) * 7
_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)


class ContextTree(NamedTuple):
    """Code lengths by sorted key. A key is a 1 bit followed by the bytes of an n-gram or context."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class LanguageModel(NamedTuple):
    """The maximum context length in bytes, with each language's context tree and bits-per-byte limit."""

    order: int
    trees: dict[str, ContextTree]
    limits: Mapping[str, float] = {}


def _select_labelled_texts(docs: DataFrame) -> DataFrame:
    labelled = docs.filter(F.isnotnull("lang") & _has_letter("text"))
    return labelled.select(
        F.col("lang").cast("string"), clean_text("text").alias("text")
    )


def sample_labelled_texts(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts per ``lang`` in hash order, up to a byte budget.

    Rows without a language or a letter are dropped. ``max_bytes`` is split equally between the
    languages, and each may exceed its budget by one text.
    """
    texts = _select_labelled_texts(docs).withColumn("lot", F.xxhash64("text"))
    text_sizes = materialize(
        texts.groupBy("lang", "lot").agg(F.max(F.octet_length("text")).alias("size"))
    )
    if (num_languages := text_sizes.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    with_offsets = with_running_aggregates(
        text_sizes, "lang", "lot", sums={"ahead": F.col("size")}
    )
    sampled_keys = materialize(
        with_offsets.filter(F.col("ahead") * num_languages < max_bytes).select(
            "lang", "lot"
        )
    )
    return limit_arrow_batch_size(
        semi_join(texts, sampled_keys, ["lang", "lot"], unique=True)
        .drop("lot")
        .distinct()
    )


def train_language_model(
    docs: DataFrame, *, order: int = MAX_ORDER, max_training_bytes: int = 1 << 24
) -> LanguageModel:
    """Train a model by counting every byte of each ``text`` in all its contexts, per ``lang``.

    The model is fitted on a sample of ``max_training_bytes`` from ``sample_labelled_texts``, which
    bounds the data collected and sent to the tasks. Counts are exact, and no context is pruned.
    Duplicate texts count once, and empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}, not {order}")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_count_ngrams(batch, order) for batch in batches if batch.num_rows)

    suffixes = (
        F.col("gram").bitwiseAND(marker - 1).bitwiseOR(marker)
        for marker in (1 << 8 * size for size in range(1, order + 2))
    )
    counts = (
        sample_labelled_texts(docs, max_training_bytes)
        .mapInArrow(count_partition_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("gram", F.explode(F.array(*suffixes)))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def calibrate_language_model(
    model: LanguageModel, held_out: DataFrame, *, margin: float = 2.0
) -> LanguageModel:
    """Return the model with ``limits`` set to each language's median bits per byte plus ``margin``.

    A text in an unknown language is still assigned to a known one, often with a score near 1, but
    can be detected by how poorly that language compresses it. The median is exact and covers all
    distinct, correctly classified ``held_out`` texts; a language with none gets no limit. The rates
    are ranked in slices, so no single task holds all the rates of a large language.
    """
    predictions = limit_arrow_batch_size(_select_labelled_texts(held_out)).withColumn(
        "found", identify_language("text", model)
    )
    rate_if_correct = F.when(
        F.col("found.lang_pred") == F.col("lang"), F.col("found.bits_per_byte")
    )
    by_text = predictions.groupBy("lang", F.unhex(F.sha2("text", 256)).alias("digest"))
    rates = materialize(
        by_text.agg(F.min(rate_if_correct).alias("rate")).dropna(subset="rate")
    )
    ranked = with_running_aggregates(
        rates, "lang", ["rate", "digest"], sums={"below": F.lit(1)}
    )
    median_rows = skew_join(ranked, rates.groupBy("lang").count(), "lang").filter(
        F.abs(2 * F.col("below") + 1 - F.col("count")) <= 1
    )
    medians = median_rows.groupBy("lang").agg(F.avg("rate")).collect()
    return model._replace(
        limits={lang: rate + margin for lang, rate in medians if rate}
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict a text's language, returning a struct of ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the posterior probability among the model's languages under a uniform prior; ties
    are broken by language name. If the text is null or has no letter, or the model has no
    languages, the result is ``und`` with score 0 and 8 bits per byte.
    """

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        return _identify(texts, model)

    return identify(F.when(_has_letter(text), clean_text(text)))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows whose ``text`` is in one of ``languages`` (default: all the model's languages).

    Drops texts that are null, have no letter, score too low, or compress poorly under the predicted
    language, as happens with an unknown script. After ``calibrate_language_model``, this also
    covers unknown languages in a known script. Each row is evaluated independently.
    """
    allowed_languages = list(model.trees if languages is None else languages)
    prediction = identify_language("text", model)
    limits = F.map_from_arrays(
        F.lit(list(model.limits)), F.lit(list(model.limits.values()))
    )
    lang_limit = F.try_element_at(
        limits.cast("map<string, double>"), prediction.lang_pred
    )
    tolerance = F.try_divide(F.lit(SPARE_BITS), F.octet_length("text"))
    return limit_arrow_batch_size(docs).filter(
        prediction.lang_pred.isin(allowed_languages)
        & (prediction.score >= min_score)
        & (
            prediction.bits_per_byte
            < F.least(lang_limit + tolerance, F.lit(max_bits_per_byte))
        )
    )


def _has_letter(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def _iter_tagged_ngrams(
    texts: pa.Array, tags: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield sorted chunks of the n-grams ending at each byte, with their text's tag in the low bits."""
    joined = (_PADDING + b" ").join(
        [b"", *pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()]
    )
    stream = np.frombuffer(joined.translate(_LETTERS_ONLY), np.uint8)
    non_space = stream != ord(" ")
    stream = stream[non_space | np.roll(non_space, 1)]
    windows = np.ndarray(max(0, len(stream) - len(_PADDING)), ">i8", stream, strides=1)
    pad_count = 0
    for start in range(0, len(windows), _CHUNK_BYTES):
        ngrams = windows[start : start + _CHUNK_BYTES] & ((1 << 8 * (order + 1)) - 1)
        is_padding = stream[start + len(_PADDING) :][: len(ngrams)] == _PAD_BYTE
        pad_indices = np.flatnonzero(is_padding)
        run_lengths = np.diff(pad_indices, prepend=-1, append=len(ngrams)) - 1
        run_tags = tags[(pad_count + np.arange(len(run_lengths))) // len(_PADDING)]
        pad_count += len(pad_indices)
        tagged = ngrams[~is_padding]
        tagged <<= _TAG_BITS
        tagged |= np.repeat(run_tags, run_lengths)
        tagged.sort()
        yield tagged


def _run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a non-empty sorted array and their counts."""
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[starts], np.diff(starts, append=len(ordered))


def _count_ngrams(batch: pa.RecordBatch, order: int) -> pa.RecordBatch:
    langs = batch["lang"].dictionary_encode()
    chunks = map(
        _run_length_encode,
        _iter_tagged_ngrams(batch["text"], langs.indices.to_numpy(), order),
    )
    tagged, counts = map(np.concatenate, zip(*chunks))
    tagged, inverse = np.unique(tagged, return_inverse=True)
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(tagged & ((1 << _TAG_BITS) - 1)),
            "gram": tagged >> _TAG_BITS,
            "count": np.bincount(inverse, counts).astype(np.int64),
        }
    )


def _suffix(keys: np.ndarray, markers: np.ndarray | int) -> np.ndarray:
    return keys & (markers - 1) | markers


def _build_context_tree(ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Convert n-gram counts into code lengths.

    Exclusion rescales the remaining probabilities in the shorter context by a single factor that
    depends only on the context escaped from, so the factor is included in the cost of that escape.
    """
    contexts, num_symbols = _run_length_encode(ngrams >> 8)
    context_idx = np.repeat(np.arange(len(contexts)), num_symbols)
    totals = np.bincount(context_idx, counts) + num_symbols

    non_root = context_idx > 0
    suffix_markers = 1 << (np.frexp(ngrams[non_root])[1].astype(np.int64) - 9)
    suffix_idx = np.searchsorted(ngrams, _suffix(ngrams[non_root], suffix_markers))
    excluded = np.bincount(
        context_idx[non_root],
        counts[suffix_idx] / totals[context_idx[suffix_idx]],
        len(contexts),
    )
    escape_bits = np.log2(totals / num_symbols * (1 - excluded))
    escape_bits[0] += np.log2(256 - num_symbols[0])
    return ContextTree(
        ngrams, np.log2(totals[context_idx] / counts), contexts, escape_bits
    )


def _look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> tuple:
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    found = keys[indices] == query_keys
    return found, values[indices] * found


def _ngram_code_lengths(
    tree: ContextTree, ngrams: np.ndarray, order: int
) -> np.ndarray:
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for size in range(order + 1, 0, -1):
        keys = _suffix(ngrams[pending], 1 << 8 * size)
        found, cost = _look_up(tree.grams, tree.gram_bits, keys)
        bits[pending] += cost
        pending = pending[~found]
        bits[pending] += _look_up(tree.contexts, tree.escape_bits, keys[~found] >> 8)[1]
    return bits


def code_lengths(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits per language and text, and the number of bytes encoded per text."""
    bits = np.zeros((len(model.trees), len(texts)))
    sizes = np.zeros(len(texts))
    for tagged in _iter_tagged_ngrams(texts, np.arange(len(texts)), model.order):
        rows = tagged & ((1 << _TAG_BITS) - 1)
        ngrams, counts = _run_length_encode(tagged >> _TAG_BITS)
        sizes += np.bincount(rows, minlength=len(texts))
        for lang_bits, tree in zip(bits, model.trees.values()):
            costs = np.repeat(_ngram_code_lengths(tree, ngrams, model.order), counts)
            lang_bits += np.bincount(rows, costs, len(texts))
    return bits, sizes


def _identify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rates = np.full(len(texts), 8.0)
    if model.trees:
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        bits, sizes = code_lengths(texts.drop_null(), model)
        min_bits = bits.min(axis=0)
        labels[is_valid] = np.array(list(model.trees), object)[bits.argmin(axis=0)]
        scores[is_valid] = 1 / np.exp2(min_bits - bits).sum(axis=0)
        rates[is_valid] = min_bits / sizes
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores, rates],
        ["lang_pred", "score", "bits_per_byte"],
    )
