"""Score text rarity using corpus frequencies of hashed character and word n-grams.

Frequencies are counted over all documents without labels, so the scores do not favour trusted
texts over other high-quality texts.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import corpus

BUCKET_BITS = 16
TRIGRAMS, WORDS, WORD_PAIRS = KINDS = range(3)

_TABLE_SHAPE = (len(KINDS), 1 << BUCKET_BITS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smooth with a prior of 20 average words, so a few rare words do not dominate a short text's score.
_PRIOR_NGRAM_COUNTS = (120, 20, 20)
# Scales surprisal to roughly the same range as the ratio features it is used with.
_NATS_PER_UNIT = 2

_LETTER_CASE = bytes.maketrans(
    f"{string.ascii_letters}!?\n".encode(), b"a" * 26 + b"A" * 26 + b".. "
)


class NgramModel(NamedTuple):
    """Surprisal relative to the average n-gram, in nats, per n-gram kind and hash bucket."""

    rarity: np.ndarray


def train_ngram_model(docs: DataFrame) -> NgramModel:
    """Train an n-gram model on the full ``text`` of every row.

    Null texts contribute no n-grams, and duplicate rows are counted each time. Each task
    pre-aggregates into a fixed-size table, so only those counts are shuffled and collected. Empty
    input gives every n-gram the same rarity.
    """
    texts = corpus.limit_arrow_batch_size(docs).select(corpus.to_utf8_bytes("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "cell long, grams long")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros(_TABLE_SHAPE)
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    # The counts include each text's own n-grams, so treat a count of 1 the same as unseen.
    surprisal = -np.log(np.maximum(counts, 1))
    mean_surprisal = (surprisal * counts).sum(axis=1) / np.maximum(
        counts.sum(axis=1), 1
    )
    return NgramModel((surprisal - mean_surprisal[:, None]).astype(np.float32))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_TABLE_SHAPE, np.int64)
    for batch in batches:
        for data in batch.column(0):
            for kind, buckets in iter_ngram_buckets(data.as_py()):
                np.add.at(counts[kind], buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "grams": counts.flat[cells]})


def iter_ngram_buckets(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the hash buckets of a text's byte trigrams, words and word bigrams, block by block."""

    def hash_to_buckets(codes: np.ndarray) -> np.ndarray:
        return (codes * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS)

    for start in range(0, len(data) - 2, corpus.BLOCK_BYTES):
        block = data[start : start + corpus.BLOCK_BYTES + 2] + b"\0"
        sliding_windows = np.ndarray(len(block) - 3, "<u4", block, strides=(1,))
        yield TRIGRAMS, hash_to_buckets(sliding_windows & 0xFFFFFF)
    words = []
    for block in corpus.iter_word_blocks(data):
        overlap = words[-1:]
        words = overlap + block.lower().split()
        hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        yield WORDS, hash_to_buckets(hashes[len(overlap) :])
        yield WORD_PAIRS, hash_to_buckets(hashes[:-1] * _HASH_MULTIPLIER + hashes[1:])


def compute_ngram_rarity(data: bytes, model: NgramModel) -> np.ndarray:
    """Return a text's mean excess surprisal per n-gram kind, followed by two casing error ratios.

    Scores are clipped at zero so that heavily duplicated texts are not penalised. The ratios cover
    word pairs with a lowercase letter after a sentence end, and with an uppercase letter
    mid-sentence. The first error of each type is ignored.
    """
    rarity = np.zeros(len(KINDS))
    ngram_counts = np.array(_PRIOR_NGRAM_COUNTS)
    for kind, buckets in iter_ngram_buckets(data):
        rarity[kind] += model.rarity[kind].take(buckets).sum()
        ngram_counts[kind] += len(buckets)
    excess_surprisal = rarity / ngram_counts / _NATS_PER_UNIT
    valid_count, *error_counts = map(
        data.translate(_LETTER_CASE).count, (b". A", b". a", b"a A")
    )
    error_ratios = [(count - 1) / (count + valid_count + 1) for count in error_counts]
    return np.concatenate([excess_surprisal, error_ratios]).clip(0).astype(np.float32)


def scramble(data: bytes, seed: int) -> bytes:
    """Generate gibberish by shuffling a text's words (even seed) or lowercase letters (odd seed)."""
    rng = np.random.default_rng(seed)

    def shuffle_words(block: bytes) -> bytes:
        words = block.split(b" ")
        rng.shuffle(words)
        return b" ".join(words)

    def shuffle_letters(block: bytes) -> bytes:
        codes = np.frombuffer(block, np.uint8).copy()
        is_lowercase = (codes >= ord("a")) & (codes <= ord("z"))
        codes[is_lowercase] = rng.permutation(codes[is_lowercase])
        return codes.tobytes()

    return b"".join(
        map(
            shuffle_letters if seed % 2 else shuffle_words,
            corpus.iter_word_blocks(data),
        )
    )
