"""Vectorized word and byte hashing over whole Arrow columns of text.

The functions treat all texts of a record batch as one byte array and hash every word, or every
fixed-length byte window, with a few numpy passes. A hash is a polynomial over random 64-bit byte
codes modulo 2**64, taken from prefix sums, so that any span costs two lookups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes from which on words get a cryptographic hash, as some long patterns of two letters have equal polynomials.
_LONG_WORD = 128
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = cache.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        cache[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that sums and minima over them behave as random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHash:
    """Hashes of any spans of a code array; equal spans get equal hashes wherever they stand."""

    def __init__(self, codes: np.ndarray) -> None:
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes)), out=self.sums[1:])
        self.shift = _powers(_BASE_INVERSE, len(codes) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def every(self, width: int) -> np.ndarray:
        """Hash of the `width` codes from each position on, where there are so many."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.shift[:n])


def span_hash(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair."""
    return SpanHash(codes)(start, end)


def byte_hash(raw: np.ndarray) -> SpanHash:
    """Span hashes of a byte array."""
    return SpanHash(_BYTE_CODE[raw])


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the column and the n + 1 offsets of its texts; a null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    return (_LOWER[raw] if lower else raw), offsets - offsets[0]


class Words:
    """The words of every text of a column: byte spans, hashes, and where each text's words begin."""

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> None:
        self.raw, self.offsets = text_bytes(texts, lower)
        solid = np.zeros(len(self.raw) + 2, dtype=np.int8)
        solid[1:-1] = ~separators[self.raw]
        edge = np.diff(solid)
        starts, ends = edge[:-1] == 1, edge[1:] == -1
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.raw))]
        joined = cuts[(solid[cuts] == 1) & (solid[cuts + 1] == 1)]  # a word may not run into the next text
        starts[joined], ends[joined - 1] = True, True
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.hash = byte_hash(self.raw)(self.start, self.end)
        for i in np.flatnonzero(self.end - self.start >= _LONG_WORD):
            digest = hashlib.blake2b(self.raw[self.start[i]:self.end[i]], digest_size=8).digest()
            self.hash[i] = int.from_bytes(digest, "little")

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the run of `size` words from each word on, and whether the run stays in its text."""
        n = len(self.start)
        last = np.repeat(self.first[1:], np.diff(self.first))
        whole = np.arange(n) + size <= last
        at = np.arange(n)
        return span_hash(self.hash, at, np.minimum(at + size, n)), whole


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most` bytes of text each, so that memory stays bounded."""
    lengths = np.array(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(lengths) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
        if b > a:
            yield batch.slice(a, b - a)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the `width` values from each position on; the last width - 1 results mean nothing."""
    out, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        if step >= len(out):
            break
        out[:-step] = np.minimum(out[:-step], out[step:])
        span += step
    return out


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value stands in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of `width` positions from one of the starts."""
    change = np.zeros(n + width + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change)[:n] > 0


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """One text per row of the column: its kept words with one space between them."""
    start, end = words.start[keep], words.end[keep]
    counts = np.add.reduceat(np.r_[keep, False], words.first[:-1]) if len(keep) else np.zeros(len(words.first) - 1, int)
    counts = np.where(np.diff(words.first) > 0, counts, 0)
    last = np.cumsum(counts)
    sizes = end - start + 1
    sizes[last[counts > 0] - 1] -= 1  # no space after a text's last word
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - sizes), sizes)
    padded = np.r_[words.raw, np.uint8(32)]
    out = padded[source]
    spaces = ends - 1
    out[np.delete(spaces, last[counts > 0] - 1)] = 32
    offsets = np.r_[0, ends][np.r_[0, last]].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(last), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
