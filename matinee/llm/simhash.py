"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import (
    document_key,
    limit_arrow_batch_size,
    select_document_copies,
    to_utf8_bytes,
    iter_word_blocks,
)
from matinee.llm.covering import FINGERPRINT_BITS, hamming_components
from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a signed 64-bit fingerprint of the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle is
    counted. Text shorter than one shingle is treated as a single shingle, and null or blank text
    returns 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(data.as_py(), shingle_words) for data in texts), pa.int64()
        )

    return fingerprint_udf(to_utf8_bytes(text))


def _shingle_blocks(data: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    overlap, word_count = [], 0
    for block in iter_word_blocks(data):
        words = overlap + block.lower().split()
        word_count += len(words) - len(overlap)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        overlap = words[max(0, len(words) - shingle_words + 1) :]
    if 0 < word_count < shingle_words:
        yield [b" ".join(overlap)]


def _fingerprint(data: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for shingles in _shingle_blocks(data, shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster by ``text`` and return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint 0
    and are connected like any other. Duplicate rows are preserved. Rows with a null id are still
    assigned to a component, whose id is null only if all its members have null ids. Empty input
    returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    clustered_df = skew_join(
        fingerprints_df,
        _find_representatives(fingerprints_df, max_distance),
        "fingerprint",
    )
    return clustered_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``.

    Exactly one row per group is kept, even with duplicate rows or duplicate or null ids. All null
    and blank texts belong to the same group.
    """
    representatives_df = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys_df = representatives_df.filter("own = first").selectExpr(
        "own AS key", "1 AS copies"
    )
    return select_document_copies(docs, document_key(), retained_keys_df)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(
        limit_arrow_batch_size(docs).select(document_key().alias("key"), fingerprint)
    )


def _min_document_key(key_col: str) -> Column:
    return F.min(F.struct(F.isnull(f"{key_col}.doc_id"), key_col))[key_col]


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the smallest key of each ``fingerprint`` (``own``) and its component (``first``)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            _min_document_key("key").alias("own")
        )
    )
    components_df = hamming_components(distinct_df.select("fingerprint"), max_distance)
    members_df = materialize(components_df.join(distinct_df, "fingerprint"))
    min_keys_df = members_df.groupBy("component").agg(
        _min_document_key("own").alias("first")
    )
    representatives_df = skew_join(members_df, min_keys_df, "component").select(
        "fingerprint", "first"
    )
    return distinct_df.join(representatives_df, "fingerprint", "left").withColumn(
        "first", F.coalesce("first", "own")
    )
