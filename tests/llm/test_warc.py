"""Test lossless WARC round trips, third-party archive layouts and capture assembly."""

from __future__ import annotations

import gzip
import random
import re
import zlib

import pytest
from pyspark.errors import AnalysisException

from matinee.llm import members as gzip_members
from matinee.llm.captures import assemble_captures
from matinee.llm.warc import read_warc, write_warc
from tests.llm.support import add_conflicting_columns, table
from tests.support import assert_same_rows, configured

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "record_type string, record_id string, concurrent_to array<string>, refers_to string"

# All test data is synthetic. This payload mimics WARC records to test record boundary detection.
FAKE_WARC_RECORDS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\0é😀" * 3
    + "\r\n"
)


def record(
    record_type: str, record_id: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{extra_headers}"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    rows = [
        (5, "https://example.org/a#top", FAKE_WARC_RECORDS),
        (3, "https://example.org/b", FAKE_WARC_RECORDS),
        (None, "https://example.org/c", FAKE_WARC_RECORDS),
        (6, None, None),
        (7, "https://example.org/x y\r\nWARC-Type: request", ""),
        (8, "https://example.org/d", "x" * 99),
        (9, "https://example.org/e", "x" * 99),
        (9, "https://example.org/e", "x" * 99),
        (10, "https://example.org/f", "long page\r\n\r" * 1_500_000),
    ]
    output_dir = tmp_path / "archives"
    write_warc(
        add_conflicting_columns(table(spark, PAGE_SCHEMA, rows)), str(output_dir)
    )
    actual = {}
    for capture in assemble_captures(read_warc(spark, str(output_dir))).collect():
        (request,), (metadata,) = capture.requests, capture.metadata
        assert (
            request.http_header.startswith("GET ")
            and request.target_uri == metadata.target_uri
        )
        page_id = int(metadata.payload.split()[1]) if metadata.payload else None
        original = capture.original or capture.response
        actual[page_id] = (
            capture.response.record_type,
            original.target_uri,
            original.payload.decode(),
        )
    assert {page: html for page, (*_, html) in actual.items()} == {
        p: h or "" for p, _, h in rows
    }
    revisits = {
        page: uri
        for page, (record_type, uri, _) in actual.items()
        if record_type == "revisit"
    }
    assert revisits == {5: "https://example.org/b", None: "https://example.org/b"}
    assert actual[6][1] == "about:blank"

    member_count = 0
    for file in output_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and len(block) == int(re.findall(rb"Length: (\d+)", header)[-1]) + 4
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == 3 * len(rows)


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path))


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path / "archives"))
    assert assemble_captures(read_warc(spark, str(tmp_path / "archives"))).isEmpty()


def test_reads_uncompressed_and_malformed_archives_without_silent_data_loss(
    spark, tmp_path
):
    binary = bytes(range(256)) + b"\r\n\r\n\r\n"
    link_headers = "WARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"
    truncated = record("resource", "d", b"0123456789")[:-10]
    (tmp_path / "one.warc").write_bytes(
        record("resource", "a", binary) + b"noise" + truncated
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(
            record("metadata", "b", b"") + record("metadata", "c", binary, link_headers)
        )
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted((r.record_type, r.payload, r.concurrent_to or []) for r in rows) == [
        ("metadata", b"", []),
        ("metadata", binary, ["a", "b"]),
        ("resource", binary, []),
        ("unreadable", truncated, []),
        ("unreadable", b"noise", []),
    ]


def test_corrupt_gzip_returns_valid_records_and_one_unreadable_record(spark, tmp_path):
    # These archives are deliberately corrupted for this test.
    blocks = {name: random.Random(name).randbytes(9000) for name in "abc"}
    records = [record("resource", name, block) for name, block in blocks.items()]
    a, b, c = (gzip.compress(data, mtime=0) for data in records)
    archives = {
        "cut_off": (a + b + c[:5000], "ab"),
        "cut_in_a_header": (a + b + c[:2], "ab"),
        "one_member_cut_off": (gzip.compress(b"".join(records), mtime=0)[:-5000], "ab"),
        "flipped_bit": (a + b[:4000] + bytes([b[4000] ^ 1]) + b[4001:] + c, "ac"),
        "lost_middle": (a + b[:4000] + c, "ac"),
        "not_gzip": (b"plain text", ""),
    }
    for name, (archive_bytes, valid_ids) in archives.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(archive_bytes)
        rows = read_warc(spark, str(tmp_path / name)).collect()
        assert {r.record_id: r.payload for r in rows if r.record_id} == {
            n: blocks[n] for n in valid_ids
        }
        assert [r.record_type for r in rows if not r.record_id] == ["unreadable"], name


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 5000, 1 << 20])
@pytest.mark.parametrize("held_bytes", [10, 1 << 22])
def test_inflate_is_independent_of_chunk_and_buffer_size(
    monkeypatch, chunk_bytes, held_bytes
):
    monkeypatch.setattr(gzip_members, "HELD_BYTES", held_bytes)
    contents = [b"", b"x" * 100_000, random.Random(0).randbytes(10_000), b"end"]
    compressed = b"\0\0\0\0".join(map(gzip.compress, contents)) + b"\0"
    chunks = (
        compressed[start : start + chunk_bytes]
        for start in range(0, len(compressed), chunk_bytes)
    )
    assert b"".join(gzip_members.inflate(chunks)) == b"".join(contents)


def test_read_avoids_shuffle_and_rejects_partially_renamed_output(
    spark, tmp_path, capsys
):
    (tmp_path / "one.warc").write_bytes(record("resource", "a", b"text"))
    read_warc(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out
    (tmp_path / "part-00001-0a1b-c000.txt").write_bytes(
        gzip.compress(record("resource", "b", b""))
    )
    with pytest.raises(ValueError, match="stopped"):
        read_warc(spark, str(tmp_path))


def test_reads_uncompressed_archives_across_split_boundaries(spark, tmp_path):
    blocks = [
        b"",
        FAKE_WARC_RECORDS.encode(),
        *(b"\xff" * size + b"\r\n" * (size % 3) for size in range(13)),
    ]
    archives = {"one": blocks, "two": blocks[:3], "empty": []}
    for name, payloads in archives.items():
        records = (
            record("resource", f"{name}{i}", block) for i, block in enumerate(payloads)
        )
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
    expected = [
        (f"{name}{i}", body)
        for name in archives
        for i, body in enumerate(archives[name])
    ]
    for split_bytes in (13, 500):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert_same_rows(
                read_warc(spark, str(tmp_path))["record_id", "payload"], expected
            )


def test_resolves_record_links_in_both_directions(spark):
    rows = [
        ("response", "a", [], None),
        ("response", "a", [], None),
        ("request", "a1", ["a", "b"], None),
        ("metadata", "a2", ["a"], None),
        ("metadata", "a2", ["a"], None),
        ("revisit", "b", ["b1", "lost"], "a"),
        ("request", "b1", None, None),
        ("metadata", "b3", ["b1", None], None),
        ("metadata", "b2", ["b", "lost"], None),
        ("request", "c1", ["c"], None),
        ("metadata", "c2", ["c"], None),
        ("request", "d1", [], None),
        ("revisit", "e", [], "lost"),
        ("warcinfo", "f", [], None),
        (None, None, None, None),
    ]
    captures = {
        c.capture_id: [
            r and r.record_id
            for r in (c.response, c.original, *c.requests, *c.metadata)
        ]
        for c in assemble_captures(
            add_conflicting_columns(table(spark, RECORD_SCHEMA, rows))
        ).collect()
    }
    assert captures == {
        "a": ["a", None, "a1", "a2"],
        "b": ["b", "a", "b1", "b2", "b3"],
        "c": [None, None, "c1", "c2"],
        "d1": [None, None, "d1"],
        "e": ["e", None],
    }


def test_splits_oversized_capture_into_multiple_rows(spark):
    rows = [("response", "a", [], None), ("response", None, [], None)]
    rows += [("metadata", f"m{i}", ["a"], None) for i in range(200)]
    captures = assemble_captures(
        table(spark, RECORD_SCHEMA, rows), max_companions=20
    ).collect()
    assert sorted(r.record_id for c in captures for r in c.metadata) == sorted(
        r[1] for r in rows[2:]
    )
    assert max(len(c.metadata) for c in captures) < 40
    assert [c.part for c in captures if c.response] == [0, 0]
