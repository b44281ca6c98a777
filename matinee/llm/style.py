"""Compact writing style feature vectors built from surface statistics and n-gram rarity."""

from __future__ import annotations

import io
import operator
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.llm.corpus import to_utf8_bytes, iter_word_blocks
from matinee.llm.wording import NgramModel, compute_ngram_rarity, scramble

# Non-ASCII bytes count as lowercase letters. Unlisted bytes fall into an extra catch-all class.
_CHARACTER_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"<>[]{}=/\\_",
    b"#$%&*+@^`~",
    b"|",
)
_KINDS = len(_CHARACTER_KINDS) + 1
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(_CHARACTER_KINDS) if byte in members),
        _KINDS - 1,
    )
    for byte in range(256)
)
_LENGTH_CLASS = np.array(
    [0, 0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4, 4, 4, 4, 4, 4, 4, 4, 4, 5]
)
_LENGTH_CLASSES = _LENGTH_CLASS[-1] + 1
_PASSAGE_WORDS = 50

# Prepended to every text as a smoothing prior, so very short texts do not get extreme frequencies.
_PRIOR_TEXT = b"A few words say little about a text, so it is taken to be ordinary until shown otherwise."

# One in this many texts is sampled to also produce a scrambled copy.
SCRAMBLED_ONE_IN = 5


def style_vector(text: Column | str, ngram_model: NgramModel | None = None) -> Column:
    """Return the style feature vector of the full text, or null for null or blank text.

    Features are the square roots of the relative frequencies of each character class, bytes in
    duplicate lines, each word length bucket, words that repeat the previous word, and words
    repeated within a passage. If a corpus ``ngram_model`` is given, the values from
    ``compute_ngram_rarity`` are appended.
    """

    @F.arrow_udf("array<float>")
    def style_udf(texts: pa.Array) -> pa.Array:
        features = (compute_style_features(data.as_py(), ngram_model) for data in texts)
        return pa.array(features, pa.list_(pa.float32()))

    return style_udf(to_utf8_bytes(text))


def style_and_scrambled_vectors(text: Column | str, ngram_model: NgramModel) -> Column:
    """Return a text's ``style`` vector and, for one in five texts, that of a ``scrambled`` copy.

    Sampling and scrambling are deterministic and depend only on the text.
    """

    def compute_feature_pair(data: bytes) -> dict:
        seed, bucket = divmod(zlib.crc32(data), SCRAMBLED_ONE_IN)
        scrambled_features = (
            None
            if bucket
            else compute_style_features(scramble(data, seed), ngram_model)
        )
        return {
            "style": compute_style_features(data, ngram_model),
            "scrambled": scrambled_features,
        }

    @F.arrow_udf("struct<style: array<float>, scrambled: array<float>>")
    def feature_pair_udf(texts: pa.Array) -> pa.Array:
        pair_type = pa.struct(
            dict.fromkeys(("style", "scrambled"), pa.list_(pa.float32()))
        )
        return pa.array(
            (compute_feature_pair(data.as_py()) for data in texts), pair_type
        )

    return feature_pair_udf(to_utf8_bytes(text))


def compute_style_features(
    data: bytes, ngram_model: NgramModel | None = None
) -> np.ndarray | None:
    """Compute the ``style_vector`` features for a single UTF-8 encoded text."""
    if not data or data.isspace():
        return None
    surface_features = _compute_surface_features(data)
    return (
        np.concatenate([surface_features, compute_ngram_rarity(data, ngram_model)])
        if ngram_model
        else surface_features
    )


def _compute_surface_features(data: bytes) -> np.ndarray:
    byte_stats = np.zeros(_KINDS + 1)
    word_stats = np.zeros(_LENGTH_CLASSES + 2)
    data = b"%s\n%s\n" % (_PRIOR_TEXT, data)
    unique_lines = set(io.BytesIO(data))
    byte_stats[-1] = (
        len(data)
        - data.count(b"\n")
        - (sum(map(len, unique_lines)) - len(unique_lines))
    )
    # The last passage of each block is never empty and carries over into the next block.
    passage = []
    for block in iter_word_blocks(data[:-1]):
        char_classes = np.frombuffer(block.translate(_KIND_OF_BYTE), np.uint8)
        byte_stats[:_KINDS] += np.bincount(char_classes, minlength=_KINDS)

        words = block.split()
        length_classes = _LENGTH_CLASS.take(
            np.fromiter(map(len, words), int, len(words)), mode="clip"
        )
        word_stats[:_LENGTH_CLASSES] += np.bincount(
            length_classes, minlength=_LENGTH_CLASSES
        )
        word_stats[-2] += sum(map(operator.eq, (passage[-1:] or [None]) + words, words))
        words = passage + words
        *starts, last_start = range(0, len(words), _PASSAGE_WORDS)
        word_stats[-1] += last_start - sum(
            len(set(words[i : i + _PASSAGE_WORDS])) for i in starts
        )
        passage = words[last_start:]
    word_stats[-1] += len(passage) - len(set(passage))
    byte_stats /= byte_stats[:_KINDS].sum()
    word_stats /= word_stats[:_LENGTH_CLASSES].sum()
    return np.sqrt(np.concatenate([byte_stats, word_stats]), dtype=np.float32)
