"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space and U+0009 to U+000D.  All functions
work on the UTF-8 buffer of a whole column at once, in slices of bounded size,
so that memory follows the number of words and not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text hashed at once, at some 40 bytes of working memory for each of its bytes.
SLICE_BYTES = 1 << 18

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def row_slices(batch: pa.RecordBatch, text_col: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text each, or one longer row."""
    _, offsets = text_buffer(batch.column(text_col))
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(batch))
        yield batch.slice(first, last - first)
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 word offsets of the rows."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] |= word[inner]
    last[inner - 1] |= word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, given the buffer and the words' start bytes."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(starts, starts[k] + SLICE_BYTES)))
        a, b = starts[k], starts[stop] if stop < len(starts) else len(data)
        at = starts[k:stop] - a
        length = np.diff(at, append=b - a)
        powers = np.full(int(length.max()), _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        place = np.arange(b - a) - np.repeat(at, length)
        out[k:stop] = np.add.reduceat(_BYTE[data[a:b]] * powers[place], at)
        k = stop
    return mix(out)


def windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (all rows as one sequence)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = mix(np.array([seed + 1], np.uint64))[0] | np.uint64(1)
    values = mix(hashes ^ base) if seed else hashes
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= base
        out += values[i : i + n]
    return mix(out)


def inside(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of the ``n`` windows lie within one row."""
    keep = np.ones(n, bool)
    for back in range(1, size):
        cut = offsets[1:-1] - back
        keep[cut[(cut >= 0) & (cut < n)]] = False
    return keep
