"""Shared helpers for text operators: byte-level text handling and document selection by key."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 6 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WHITE_SPACE = re.compile(rb"\s")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes and return ``df`` unchanged.

    A Python worker uses several times the batch size outside the executor heap and retains that
    memory for later tasks. An explicitly configured batch size is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Apply ``clean_text`` and return the result as UTF-8 bytes."""
    return clean_text(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(clean_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def iter_word_blocks(data: bytes) -> Iterator[bytes]:
    """Yield the full text in blocks split at word boundaries, to bound the size of word lists."""
    start = 0
    while match := _WHITE_SPACE.search(data, start + BLOCK_BYTES):
        yield data[start : match.start()]
        start = match.start()
    yield data[start:]


def document_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


def select_document_copies(
    docs: DataFrame, key: Column, wanted: DataFrame
) -> DataFrame:
    """Replicate each document according to the ``key`` and ``copies`` columns of ``wanted``.

    Rows are deduplicated by key before the only shuffle of the texts, so a heavily duplicated
    row does not cause task skew.
    """
    # Match the other side's key type exactly so the join can reuse the deduplication shuffle.
    key = key.cast(wanted.schema["key"].dataType.toNullable())
    deduped = docs.select(
        key.alias("key"), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    selected = deduped.join(wanted.filter("copies > 0").select("key", "copies"), "key")
    return selected.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )
