"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matinee.llm.corpus import clean_text, limit_arrow_batch_size

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern that a byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Whitespace runs much longer than this overflow the stack in tiktoken's regex engine.
_MAX_FAST_PATH_WORD_LENGTH = 10_000

_DOCUMENTS_PER_BATCH = 256


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def token_pieces(
    docs: DataFrame,
    capacity: int,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize ``text`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty one has length 1. No other special
    tokens are added, but those that appear in the text are encoded as their ids. Only documents
    longer than ``capacity`` are split, with the remainder going in the first piece. ``start`` is
    the piece's token offset, and ``ids`` holds little-endian unsigned 32-bit integers. Each row is
    split independently, regardless of id, and empty input returns no rows.

    The tokenizer file is read on the driver and shipped to executors in the task closure.
    """
    if capacity < 1:
        raise ValueError(f"The capacity must be at least 1, not {capacity}")
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition)
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
                doc_ids = batch["doc_id"].slice(offset, _DOCUMENTS_PER_BATCH)
                yield _split_into_pieces(
                    doc_ids, [next(encoded) + eos_bytes for _ in doc_ids], capacity
                )
            # Free this batch's words so they are not held in memory while the next batch is split.
            del encoded
            pa.default_memory_pool().release_unused()

    texts_df = limit_arrow_batch_size(docs).select(
        "doc_id", clean_text("text").alias("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_batches, output_schema)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, since each new one grows the worker's heap."""
    return Encoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[bytes], capacity: int
) -> pa.RecordBatch:
    id_size, pieces = ID_TYPE.itemsize, []
    for row, ids in enumerate(encoded_docs):
        ends = range(len(ids) // id_size, 0, -capacity)
        for piece, (start, end) in enumerate(pairwise([0, *reversed(ends)])):
            pieces.append(
                (row, piece, start, end - start, ids[start * id_size : end * id_size])
            )
    row_indices, piece_indices, *other_columns = map(pa.array, zip(*pieces))
    return pa.record_batch(
        [doc_ids.take(row_indices), piece_indices.cast(pa.int32()), *other_columns],
        ["doc_id", "piece", "start", "length", "ids"],
    )


class Encoder:
    """Encoder that matches the ``tokenizers`` library, with a fast path for plain byte-level BPE.

    Byte-level BPE never merges across a space with a visible character on either side, so texts
    are split there and each distinct word in a batch is encoded once, using ``tiktoken`` with the
    same vocabulary. Texts containing a special token, and all texts for other tokenizer types,
    fall back to being encoded whole by ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._specials = [token["content"] for token in config["added_tokens"]]
        ranks = _merge_ranks(config)
        self._by_word = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return an iterator over each text's token ids, packed as bytes."""
        if not self._by_word:
            return map(self._encode_whole, texts)
        has_special = np.zeros(len(texts), bool)
        for special_token in self._specials:
            has_special |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        words, word_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        return (
            (
                self._encode_whole(texts[row])
                if has_special[row]
                else encoded_words.take(word_indices[start:end])
                .buffers()[2]
                .to_pybytes()
            )
            for row, (start, end) in enumerate(pairwise(word_offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_whole(self, text: pa.Scalar) -> bytes:
        return np.array(self._ids(text.as_py()), ID_TYPE).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = array("L"), array("q", [0])
        encode_fast = self._by_word.encode_ordinary
        for word in words.to_numpy(zero_copy_only=False):
            ids.fromlist(
                encode_fast(word)
                if len(word) <= _MAX_FAST_PATH_WORD_LENGTH
                else self._ids(word)
            )
            offsets.append(len(ids))
        return _array_from_offsets(
            pa.large_binary(),
            np.array(ids, ID_TYPE),
            np.array(offsets) * ID_TYPE.itemsize,
        )


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, or return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer.get("add_prefix_space"), pre_tokenizer.get("use_regex", True))
        != (False, True)
        or definition.get("normalizer")
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    # The vocabulary stores visible bytes as is and maps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    base_tokens = [token for token in model["vocab"] if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in base_tokens + merged_tokens]
    if len(base_tokens) != 256 or any(
        prev_id >= next_id for prev_id, next_id in pairwise(ids[256:])
    ):
        return None
    return dict(
        zip(
            (
                token.translate(byte_decoder).encode("latin-1")
                for token in base_tokens + merged_tokens
            ),
            ids,
        )
    )


def _array_from_offsets(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, plus each text's start index and the final end index."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[: text_offsets[-1]]
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_visible = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
    split_offsets = np.concatenate(
        [
            text_offsets,
            spaces[is_visible[data[spaces - 1]] | is_visible[data[spaces + 1]]],
        ]
    )
    split_offsets.sort(kind="stable")
    return _array_from_offsets(pa.large_string(), data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )
