"""Decompress a multi-member gzip stream, recovering from truncated or corrupt members."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

# A member's content is buffered until its checksum is verified, unless it exceeds this size.
HELD_BYTES = 1 << 22

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate expands by at most about 1000x, so one step yields a few megabytes at worst.
_STEP_BYTES = 1 << 12


class CorruptSegment(NamedTuple):
    """A marker for corruption in the stream, with the untrusted ``content`` that precedes it."""

    content: bytes


def inflate(chunks: Iterator[bytes]) -> Iterator[bytes | CorruptSegment]:
    """Yield the decompressed content of a chunked gzip file, with a ``CorruptSegment`` wherever data is lost.

    After corruption, reading resumes at the next member. Zero bytes between members are padding.
    """
    raw = bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        raw.extend(chunk or b"")
        return chunk is not None

    while raw or read_more():
        if len(raw) < len(_GZIP_MAGIC) and read_more():
            continue
        if not raw.startswith(_GZIP_MAGIC):
            start = raw.find(_GZIP_MAGIC)
            skip_bytes = (
                start if start >= 0 else max(len(raw) - len(_GZIP_MAGIC) + 1, 1)
            )
            if any(raw[:skip_bytes]):
                yield CorruptSegment(b"")
            del raw[:skip_bytes]
            continue
        decompressor = zlib.decompressobj(wbits=31)
        buffered = bytearray()
        consumed = 0
        try:
            while not decompressor.eof and (consumed < len(raw) or read_more()):
                block = raw[consumed : consumed + _STEP_BYTES]
                buffered += decompressor.decompress(block)
                consumed += len(block) - len(decompressor.unused_data)
                if max(len(buffered), consumed) > HELD_BYTES:
                    yield bytes(buffered)
                    del raw[:consumed]
                    buffered, consumed = bytearray(), 0
        except zlib.error:
            yield CorruptSegment(bytes(buffered))
        else:
            # A member that overran later members to the end of the file is corrupt, not just truncated.
            overran = not decompressor.eof and raw.find(_GZIP_MAGIC, 1) > 0
            yield CorruptSegment(bytes(buffered)) if overran else bytes(buffered)
            if not decompressor.eof:
                yield CorruptSegment(b"")
        del raw[: consumed if decompressor.eof else 1]
