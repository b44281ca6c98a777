"""Tests for token chunking against the tokenizer, and packing against best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matinee.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from matinee.llm.queries import packed_pieces, read_table
from matinee.llm.tokens import Encoder, default_tokenizer_path, token_pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def reference_token_ids(
    texts: list[str | None], path: str | None = None
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    encoded = (tokenizer.encode(text or "", add_special_tokens=False) for text in texts)
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encoded]


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        ids, start, chunk_index = ids + bytes(4), 0, 0
        while ids:
            length = len(ids) // 4 % capacity or capacity
            chunks.append((doc_id, chunk_index, start, length, ids[: 4 * length]))
            ids = ids[4 * length :]
            start = start + length
            chunk_index = chunk_index + 1
    return chunks


def reference_best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    sequences = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def assert_best_fit(packed: list, capacity: int) -> None:
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert list(sequences.values()) == reference_best_fit(
        [row.length for row in packed], capacity
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_ids(name):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"    \n\t\r'sa1.!é😀\0\x1c\x7f\x85\xa0 ",
        "the",
        "ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    texts.append("\n" * 1_100_000 + "x")
    encoder = Encoder(Path(path).read_text())
    assert list(encoder.encode(pa.array(texts))) == reference_token_ids(texts, path)
    assert list(encoder.encode(pa.array(texts)[50:60])) == reference_token_ids(
        texts[50:60], path
    )
    assert list(encoder.encode(pa.array(["", ""]))) == [b"", b""]


def test_plan_size_is_bounded_regardless_of_chunk_count():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    runs = plan_best_fit(histogram, 2048)
    assert len(runs) < 2 * 2048 * 11
    assert sum(run.count for run in runs) == sum(histogram.values())


def test_packing_matches_best_fit_when_one_length_spans_partitions(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 50) for _ in range(400)] + [7] * 300 + [None, 0, 51]
    chunks = add_conflicting_columns(
        table(spark, "length int, offset string", [(n, "old") for n in lengths])
    )
    packed = pack_pieces(chunks, 50).collect()
    assert Counter(row.length for row in packed) == Counter(lengths)
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 51}
    assert {row.rank for row in packed} == {"extra rank"}
    assert_best_fit([row for row in packed if row.sequence_id is not None], 50)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text(1, 30_000)),
    ]
    rows += [(6, "twice"), (6, "twice"), (None, "no id"), (7, "one <|endoftext|> two")]
    chunks = token_pieces(
        add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).coalesce(2), 64
    )
    expected = reference_chunks(rows, 64)
    assert_same_rows(chunks, expected)
    actual = []
    for sequence in assemble_sequences(pack_pieces(chunks, 64)).collect():
        ends = list(accumulate(4 * chunk.length for chunk in sequence.pieces))
        assert ends[-1] == len(sequence.ids) <= 4 * 64
        for chunk, end in zip(sequence.pieces, ends):
            actual.append(
                (chunk.doc_id, chunk.piece, sequence.ids[4 * chunk.offset : end])
            )
    assert_same_rows(
        actual,
        [(doc_id, chunk_index, ids) for doc_id, chunk_index, _, _, ids in expected],
    )


def test_packing_numbers_copies_and_handles_empty_input(spark):
    rows = [(n % 40, 1 + n % 2) for n in range(100)]
    packed = pack_pieces(
        table(spark, "doc_id long, length int", rows), 9, copies_by=["doc_id"]
    )
    assert_same_rows(
        packed.select("doc_id", "copy"), [(n % 40, n // 40) for n in range(100)]
    )
    assert_best_fit(packed.collect(), 9)
    assert pack_pieces(token_pieces(table(spark, DOCUMENT_SCHEMA, []), 9), 9).isEmpty()


def test_query_matches_brute_force(spark, delivered_dir):
    rows = read_table(spark, delivered_dir, "documents")["doc_id", "text"].collect()
    packed = packed_pieces(spark, delivered_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(rows, 2048)
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    assert_best_fit(packed, 2048)
