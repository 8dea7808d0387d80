"""Words of UTF-8 text as NumPy arrays: boundaries, 64-bit hashes, runs of words.

Whole Arrow batches are handled at once, without a Python object for each word. A word is
a longest run of bytes of one class, so a class of code points works on UTF-8 as long as
it takes all of U+0080 and above or none of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes in any of the inclusive ranges."""
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[first : last + 1] = True
    return chosen


#: Digits, letters and everything above ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
TOKEN_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; a bijection."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _STEP), ("down", _INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of several documents in order; ``first[i]:first[i + 1]`` are those of document i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string array with at most ``limit`` bytes together, or one longer row.

    Yields first row, end row, their bytes, and the rows' offsets in those bytes. Nulls are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield row, end, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = WORD_BYTES) -> Words:
    """Words of the documents that lie one after the other in ``data``, hashed with A-Z as a-z."""
    n = len(data)
    inside = kind[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[FOLD_CASE][data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words, and the document of each.

    A document with fewer words, but not none, counts as one run.
    """
    documents = words.documents
    n = max(0, len(words.hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _STEP + words.hashes[k : k + n]
    whole = documents[:n] == documents[length - 1 :][:n]
    hashes, of = mix(out[whole]), documents[:n][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        each = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            there = words.counts[short] > k
            at = words.first[short[there]] + k
            each[there] = each[there] * _STEP + words.hashes[at]
        hashes = np.concatenate((hashes, mix(each + words.counts[short].astype(np.uint64))))
        of = np.concatenate((of, short))
    return hashes, of
