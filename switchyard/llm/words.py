"""Words and their hashes for whole Arrow batches of texts at once.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so
words are found on the raw bytes of an Arrow string column without making a
Python string for each. Every function works on whole texts; memory follows
the batch, which ``text_blocks`` cuts into blocks of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
BLOCK_TEXTS = 1 << 16
HASH_BYTES = 1 << 17  # bytes hashed at a time, small enough for the processor's cache
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_POW = _powers(2 * HASH_BYTES + 1, BASE)
_INV = _powers(2 * HASH_BYTES + 1, pow(BASE, -1, 1 << 64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for ascending spans that do not overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        lo = start[i]
        j = max(i + 1, int(np.searchsorted(end, lo + HASH_BYTES, "right")))
        size = int(end[j - 1] - lo)
        fits = size < len(_POW)
        powers, inverse = (_POW, _INV) if fits else (_powers(size + 1, BASE), _INV)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((data[lo : lo + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=total[1:])
        a, b = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out ^ (end - start).astype(np.uint64))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values, where each is first, and the number of each element's value."""
    which, values = pd.factorize(values)
    first = np.zeros(len(values), np.int64)
    first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    return values, first, which


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case and all others as they are."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | np.uint8(0x20), data)


def span_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """``data[start:end]`` of each span as a string array."""
    length = end - start
    stop = np.cumsum(length)
    at = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - length), length)
    offsets = np.concatenate([[0], stop]).astype(np.int64)
    strings = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[at]))
    return strings.cast(pa.string())


@dataclass
class Texts:
    """A block of texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        if np.count_nonzero(mask) * 8 < len(mask):
            return np.bincount(np.searchsorted(self.bounds, np.flatnonzero(mask), "right") - 1, minlength=len(self))
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of bytes that are no gap."""
        inner = ~gap
        first, last = inner.copy(), inner.copy()
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        first[filled] = inner[filled]
        ends = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        last[ends] = inner[ends]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return start, end, np.searchsorted(self.bounds, start, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(_SPACE[self.data])


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cuts a string column into (first row, end row, texts), nulls as empty texts.

    A block holds whole texts: up to ``most`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
        j = min(j, i + BLOCK_TEXTS)
        yield i, j, Texts(raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j


def shingles(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` words in a row within one text, and the number of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(text[:n] == text[width - 1 :])
    key = hashes[whole]
    for k in range(1, width):
        key = mix(key * np.uint64(BASE) + hashes[whole + k])
    return key, whole


def distinct_shingles(texts: Texts, hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles as 48-bit hashes, sorted by text, and the text of each.

    A text with fewer words than ``width`` has all of them as its one shingle.
    """
    key, first = shingles(hashes, text, width)
    owner = text[first]
    count = np.bincount(text, minlength=len(texts))
    begin = np.concatenate([[0], np.cumsum(count)])
    for i in np.flatnonzero((count > 0) & (count < width)):
        whole = hashes[begin[i] : begin[i] + 1]
        for k in range(1, count[i]):
            whole = mix(whole * np.uint64(BASE) + hashes[begin[i] + k])
        key, owner = np.append(key, whole + np.uint64(count[i])), np.append(owner, i)
    # Text number and hash in one 64-bit number: one plain sort groups and orders both.
    both = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (key >> np.uint64(16)))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & np.uint64((1 << 48) - 1), (both >> np.uint64(48)).astype(np.int64)
