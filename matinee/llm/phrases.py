"""Compression-like similarity from Lempel-Ziv phrase sets (Raff and Nicholas, 2017).

A text is parsed from left to right into the shortest phrases that are not yet in its dictionary.
Texts that would compress well together have many phrases in common. A fingerprint is a bottom-k
MinHash signature of the phrase set, used to estimate the Jaccard similarity of two sets.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import clean_text, limit_arrow_batch_size

SIGNATURE_SIZE = 128


class _ParseState(NamedTuple):
    """Parser state at ``position``: the dictionary, partial phrase and smallest hashes."""

    position: int
    dictionary: dict[str, None]
    phrase: str
    smallest: np.ndarray


_INITIAL_STATE = _ParseState(0, {}, "", np.empty(0, np.uint32))


def parse_phrases(text: str) -> set[str]:
    """Return the set of phrases in the LZ78 dictionary of ``text``."""
    dictionary = {}
    _add_phrases(dictionary, "", text)
    return set(dictionary)


def _add_phrases(dictionary: dict[str, None], phrase: str, text: str) -> str:
    """Parse ``text`` into ``dictionary``, resuming from ``phrase``; return the partial phrase."""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return phrase


def _advance_parse(state: _ParseState, text: str, end: int, size: int) -> _ParseState:
    """Return the state at ``end`` without mutating ``state``. Only new phrases are hashed."""
    position, dictionary, phrase, min_hashes = state
    if position == end:
        return state
    previous_count = len(dictionary)
    dictionary = dictionary.copy()
    phrase = _add_phrases(dictionary, phrase, text[position:end])
    new_phrases = map(str.encode, islice(dictionary, previous_count, None))
    hashes = np.fromiter(
        map(zlib.crc32, new_phrases), np.uint32, len(dictionary) - previous_count
    )
    # CRC32 is linear in its input, so mix the bits to make the hash order effectively random.
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        hashes = (hashes ^ hashes >> 15) * np.uint32(multiplier)
    hashes = np.concatenate([min_hashes, hashes])
    hashes.sort()
    return _ParseState(
        end, dictionary, phrase, hashes[_last_occurrence_indices(hashes, size)]
    )


def _last_occurrence_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the last index of each of the ``size`` smallest distinct values in a sorted array."""
    return np.concatenate([hashes[:-1] != hashes[1:], [True]]).nonzero()[0][:size]


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not left.startswith(right[:length])
    )


def _compute_signatures(texts: list[str], size: int) -> list[str]:
    """Fingerprint each text, parsing any prefix shared with the first text only once."""
    base_text = texts[0]
    prefix_state = _INITIAL_STATE
    signatures = [""] * len(texts)
    prefix_lengths = [
        len(base_text),
        *(_common_prefix_length(base_text, text) for text in texts[1:]),
    ]
    for prefix_length, index in sorted(zip(prefix_lengths, range(len(texts)))):
        prefix_state = _advance_parse(prefix_state, base_text, prefix_length, size)
        final_state = _advance_parse(
            prefix_state, texts[index], len(texts[index]), size
        )
        signatures[index] = final_state.smallest.astype(">u4").tobytes().hex()
    return signatures


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    if left == right:
        return 1.0
    hashes = np.sort(
        np.frombuffer(bytes.fromhex(left + right), ">u4").astype(np.uint32)
    )
    last_indices = _last_occurrence_indices(hashes, size)
    # A hash present in both signatures appears twice in the merged array.
    return (last_indices[-1] + 1 - len(last_indices)) / len(last_indices)


def _group_by_first_text(
    text_ids: list[int], texts_per_row: int
) -> Iterable[list[int]]:
    """Group flattened text ids by the first id of their row, emitting each id once.

    An id that starts any row leads its own group. Every other id joins the group of the first
    row in which it appears.
    """
    groups = {base_id: [base_id] for base_id in text_ids[::texts_per_row]}
    seen = set(groups)
    for index, text_id in enumerate(text_ids):
        if text_id not in seen:
            seen.add(text_id)
            groups[text_ids[index - index % texts_per_row]].append(text_id)
    return groups.values()


def _fingerprint_and_compare(texts: list[Column | str], size: int) -> Column:
    """Compute each text's ``fingerprint`` and its similarity to the first text (``near``).

    Duplicate texts within an Arrow batch are parsed only once.
    """
    texts_per_row = len(texts)

    @F.arrow_udf("array<struct<fingerprint: string, near: double>>")
    def compare(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        text_ids = encoded.indices.to_pylist()
        signatures_by_id = {}
        for group in _group_by_first_text(text_ids, texts_per_row):
            group_texts = [encoded.dictionary[text_id].as_py() for text_id in group]
            signatures_by_id.update(zip(group, _compute_signatures(group_texts, size)))
        signatures = [signatures_by_id[text_id] for text_id in text_ids]
        similarities = [
            _estimate_jaccard(signatures[i - i % texts_per_row], sig, size)
            for i, sig in enumerate(signatures)
        ]
        results = pa.StructArray.from_arrays(
            [pa.array(signatures, pa.string()), pa.array(similarities, pa.float64())],
            ["fingerprint", "near"],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * texts_per_row, results
        )

    return compare(F.array(*map(clean_text, texts)))


def phrase_fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the full text, ascending, 8 hex digits each.

    Identical texts have identical fingerprints. Null or empty text yields the empty string.
    """
    return _fingerprint_and_compare([text], size)[0].fingerprint


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity from two fingerprints; equal fingerprints score 1.

    The estimate is the fraction of the ``size`` smallest hashes of their union that appear in
    both. It is exact if the texts have at most ``size`` phrases combined. A null fingerprint is
    treated as that of an empty text.
    """

    @F.arrow_udf("double")
    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            (_estimate_jaccard(a or "", b or "", size) for a, b in pairs), pa.float64()
        )

    return compute_similarity(left, right)


def fingerprint_documents(
    docs: DataFrame,
    other_texts: Mapping[str, Column | str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and compare it with its ``other_texts``.

    Each entry of ``other_texts`` adds ``<name>_fingerprint`` and ``near_<name>``, its
    ``fingerprint_similarity`` to ``text``. Existing columns with those names are overwritten. Rows
    are processed independently, without a shuffle, so duplicates are preserved and empty input
    returns an empty DataFrame. Null text is treated as empty. Each text uses a single dictionary
    regardless of length, and its variants are parsed only from the first differing character.
    """
    other_texts = other_texts or {}
    comparisons = _fingerprint_and_compare(["text", *other_texts.values()], size)
    new_columns = {"fingerprint": comparisons[0].fingerprint}
    for index, name in enumerate(other_texts, 1):
        new_columns[f"{name}_fingerprint"] = comparisons[index].fingerprint
        new_columns[f"near_{name}"] = comparisons[index].near
    return limit_arrow_batch_size(docs).withColumns(new_columns)
