"""Read and write web archives in the WARC format (ISO 28500).

Reads and writes both use Spark's text source, which passes bytes through unchanged. As a result,
archives can live on any filesystem Spark supports, files become visible only on task commit, and
each task holds only a few records in memory at a time.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.corpus import limit_arrow_batch_size, to_utf8_bytes
from matinee.llm.members import CorruptSegment, inflate
from matinee.operators.joins import skew_join
from matinee.sources.files import change_suffix, find_last_glob_match
from matinee.sources.scratch import materialize

UNKNOWN_TIME = dt.datetime(1970, 1, 1)
UNREADABLE = "unreadable"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 1 << 22
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(rb"^Content-Length:[ \t]*(\d{1,18})[ \t\r]*$", re.I | re.M)
_HTTP_CONTENT_TYPE = re.compile(rb"^Content-Type:[ \t]*application/http", re.I | re.M)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: dt.datetime = UNKNOWN_TIME,
    compression_level: int = 3,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each page produces a response record and two records concurrent to it: a request, and a
    metadata record containing the page id. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id (nulls last) gets the response and the others
    get revisit records. Null html is written as empty, and a null url as ``about:blank``.
    ``captured_at`` is in UTC. Record ids are derived from the row, so duplicate rows produce
    duplicate records, which are assembled into a single capture.
    """
    df = pages.select(
        "page_id",
        _target_uri(F.col("url")).alias("url"),
        to_utf8_bytes("html").alias("body"),
    )
    df = df.withColumn("digest", F.sha2("body", 256))
    candidate = F.struct(
        F.isnull("page_id"), "page_id", _record_id("response").alias("id"), "url"
    )
    originals = materialize(
        df.filter(F.length("body") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(candidate).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .select("digest", F.struct("original.id", "original.url").alias("original"))
    )

    @F.arrow_udf("binary")
    def compress(captures: pa.Array) -> pa.Array:
        compressed = (
            _gzip_members(records.as_py(), compression_level) for records in captures
        )
        return pa.array(compressed, pa.binary())

    members = compress(_capture_records(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"))
    lines = skew_join(limit_arrow_batch_size(df), originals, "digest").select(
        members.cast("string")
    )
    lines.write.text(output_dir, lineSep="\0")
    change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def _gzip_members(records: list[bytes], level: int) -> bytes:
    """Compress each record as a gzip member, omitting the output's trailing zero byte.

    The line separator restores that byte on write. A member ends with the most significant byte of
    its uncompressed length, so an empty member is appended if that byte is nonzero.
    """
    compressed = b"".join(gzip.compress(record, level, mtime=0) for record in records)
    return (compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed)[
        :-1
    ]


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n<>":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _record_id(record_type: str) -> Column:
    id_hash = F.md5(F.concat_ws(" ", F.lit(record_type), "digest", "url", "page_id"))
    uuid_parts = (
        id_hash.substr(*span) for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    return F.format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *uuid_parts)


def _fields(values: Mapping[str, Column | str]) -> Column:
    """Format the fields as ``name: value`` lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(v), F.lit("\r\n"))
        for name, v in values.items()
    )
    return F.concat_ws("", *lines)


def _format_header_block(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    return F.concat(
        F.lit(start_line), F.lit("\r\n"), _fields(fields), F.lit("\r\n")
    ).cast("binary")


def _capture_records(date: str) -> Column:
    def build_record(
        record_type: str, fields: Mapping[str, Column | str], block: Column
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
        }
        header = _format_header_block(
            "WARC/1.1", {**common_fields, **fields, "Content-Length": F.length(block)}
        )
        return F.concat(header, block, F.lit(_BLANK_LINE))

    is_revisit = F.col("original.id") != _record_id("response")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("body"),
        },
    )
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
    }
    concurrent_to = {"WARC-Concurrent-To": _record_id("response")}
    request_line = F.format_string("GET %s HTTP/1.1", F.substring_index("url", "#", 1))
    return F.array(
        build_record(
            "response",
            response_fields,
            F.when(is_revisit, http_header).otherwise(F.concat(http_header, "body")),
        ),
        build_record(
            "request",
            {**concurrent_to, "Content-Type": "application/http; msgtype=request"},
            _format_header_block(
                request_line, {"Host": F.try_parse_url("url", F.lit("HOST"))}
            ),
        ),
        build_record(
            "metadata",
            {**concurrent_to, "Content-Type": "application/warc-fields"},
            _fields({"page-id": F.col("page_id")}).cast("binary"),
        ),
    )


def field_values(fields: Column | str, name: str) -> Column:
    """Extract the value of every ``name: value`` line (case-insensitive), without angle brackets."""
    pattern = rf"(?imd)^{re.escape(name)}:[ \t]*<?([^\r\n]*?)>?[ \t]*\r?$"
    return F.regexp_extract_all(fields, F.lit(pattern))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc.gz`` and ``.warc`` files, returning one row per record.

    The columns are ``record_type``, ``record_id``, ``concurrent_to`` (an array), ``refers_to``,
    ``target_uri``, ``date``, the full WARC ``header``, the ``http_header`` if present, and the raw
    ``payload`` that follows it. Bytes that do not form a complete record become the payload of an
    ``unreadable`` record. A truncated or corrupt gzip stream yields one such record per corrupt
    section, and all valid members before and after it are still read.

    Each file is streamed through a single task with no shuffle. A directory without archives
    returns no rows. Raises ``ValueError`` if ``write_warc`` was interrupted while renaming files.
    """
    if unrenamed_path := find_last_glob_match(
        spark, f"{input_dir}/part-*-c[0-9][0-9][0-9].txt"
    ):
        raise ValueError(
            f"Writing was stopped before {unrenamed_path} was named as an archive"
        )
    chunks = limit_arrow_batch_size(
        _read_raw_chunks(spark, input_dir, ".warc.gz", b"\0\0").union(
            _read_raw_chunks(spark, input_dir, ".warc", _BLANK_LINE)
        )
    )
    records = chunks.mapInArrow(
        _parse_record_batches, "header binary, http binary, payload binary"
    )
    header = F.make_valid_utf8(F.col("header").cast("string"))

    def get_field(name: str) -> Column:
        return F.get(field_values(header, name), 0)

    return records.select(
        F.coalesce(F.lower(get_field("WARC-Type")), F.lit(UNREADABLE)).alias(
            "record_type"
        ),
        get_field("WARC-Record-ID").alias("record_id"),
        field_values(header, "WARC-Concurrent-To").alias("concurrent_to"),
        get_field("WARC-Refers-To").alias("refers_to"),
        get_field("WARC-Target-URI").alias("target_uri"),
        F.try_to_timestamp(get_field("WARC-Date")).alias("date"),
        header.alias("header"),
        F.make_valid_utf8(F.col("http").cast("string")).alias("http_header"),
        "payload",
    )


def _read_raw_chunks(
    spark: SparkSession, input_dir: str, suffix: str, delimiter: bytes
) -> DataFrame:
    """Read the raw bytes of files with ``suffix`` as ordered chunks ending in ``delimiter``.

    Hadoop's pass-through codec stops Spark from decompressing a file, which would fail on corrupt
    data. It also prevents splitting: a record can only be distinguished from a payload that looks
    like one by following the declared lengths from the start of the file.
    """
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The shaded Hadoop client bundled with Spark reads the same setting from this key.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    reader = spark.read.options(**passthrough_options)
    return reader.text(
        input_dir, lineSep=delimiter.decode(), pathGlobFilter=f"*{suffix}"
    ).select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.concat(F.col("value").cast("binary"), F.lit(delimiter)).alias("piece"),
    )


def _truncate_to_size(size: int, chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield a file's chunks, dropping the final delimiter if the file does not end with one."""
    for chunk in chunks:
        yield chunk[:size]
        size -= len(chunk)


def _split_on_blank_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Split a byte stream on blank lines, including those that span chunk boundaries."""
    buffer, tail = [], b""
    for chunk in chunks:
        *segments, remainder = (tail + chunk).split(_BLANK_LINE)
        for segment in segments:
            yield b"".join([*buffer, segment])
            buffer = []
        buffer.append(remainder[: 1 - len(_BLANK_LINE)])
        tail = remainder[1 - len(_BLANK_LINE) :]
    yield b"".join([*buffer, tail])


def _parse_file_records(path: str, raw_chunks: Iterator[bytes]) -> Iterator[tuple]:
    """Parse a file's records. Every corrupt gzip section is reported, and no record spans one."""
    content = inflate(raw_chunks) if path.endswith(".gz") else raw_chunks
    corruption_reported = False
    for is_corrupt, group in groupby(
        content, key=lambda chunk: isinstance(chunk, CorruptSegment)
    ):
        if not is_corrupt:
            for record in _parse_records(_split_on_blank_lines(group)):
                corruption_reported = record[0] is None
                yield record
            continue
        for segment in group:
            if segment.content or not corruption_reported:
                yield None, None, segment.content
            corruption_reported = True


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, pa.binary()) for values in zip(*records)]
        return pa.record_batch(columns, ["header", "http", "payload"])

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, buffered_bytes = [], 0
    for (path, file_size), file_rows in groupby(rows, key=lambda row: row[:2]):
        for record in _parse_file_records(
            path, _truncate_to_size(file_size, (row[2] for row in file_rows))
        ):
            buffer.append(record)
            buffered_bytes += sum(len(part) for part in record if part)
            if buffered_bytes >= _BATCH_BYTES:
                yield to_batch(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield to_batch(buffer)


def _parse_records(segments: Iterator[bytes]) -> Iterator[tuple]:
    """Yield (WARC header, HTTP header, payload) for each record of a file split on blank lines."""
    chunks = (
        segment if next_segment is None else segment + _BLANK_LINE
        for segment, next_segment in pairwise(chain(segments, [None]))
    )
    for chunk in chunks:
        version_match = _VERSION_LINE.search(chunk)
        length_match = version_match and _CONTENT_LENGTH.search(
            chunk, version_match.start()
        )
        if unparsed := (
            chunk[: version_match.start()] if length_match else chunk
        ).strip():
            yield None, None, unparsed
        if not length_match:
            continue
        header = chunk[version_match.start() :]
        length = int(length_match[1])
        block = bytearray()
        while len(block) < length and (next_chunk := next(chunks, None)) is not None:
            block += next_chunk
        if len(block) < length or block[length:].strip():
            yield None, None, header + block
        elif _HTTP_CONTENT_TYPE.search(header):
            http_header, _, payload = bytes(block[:length]).partition(_BLANK_LINE)
            yield header, http_header, payload
        else:
            yield header, None, bytes(block[:length])
