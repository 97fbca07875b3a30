"""Word hashes and word shingles of whole Arrow text columns, in numpy.

Texts are never split into Python strings: words are found by looking at the
column's bytes at once, and a word's hash comes from running sums over them.
All hashes depend on the words alone, not on the batch, the task or the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
ROW_SHIFT = np.uint64(44)
HASH_MASK = np.uint64((1 << 44) - 1)

_rng = np.random.default_rng(20240310)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def breaks(characters: bytes) -> np.ndarray:
    """A table that marks the bytes at which words end."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = breaks(b" \t\n\v\f\r")
NOT_LETTERS = breaks(bytes(b for b in range(128) if not chr(b).isalpha()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about `most` bytes.

    Yields the first row, the bytes and the offsets of each run. A longer text
    is a run of its own.
    """
    data, ends = text_bytes(column)
    first, rows = 0, len(ends) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        last = min(last, rows, first + (1 << 19))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_table(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if _powers.shape[1] < n:
        table = np.empty((2, n), np.uint64)
        table[:, 0] = 1
        table[0, 1:], table[1, 1:] = np.uint64(_BASE), np.uint64(_UNBASE)
        _powers = np.cumprod(table, axis=1)
    return _powers


def find_words(data: np.ndarray, offsets: np.ndarray, at: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of every word."""
    if not len(data):
        return (np.empty(0, np.int64),) * 3
    gap = at[data]
    fresh = np.empty(len(data), bool)
    fresh[0], fresh[1:] = True, gap[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(fresh & ~gap)
    last = np.empty(len(data), bool)
    last[-1], last[:-1] = True, gap[1:]
    ends = offsets[1:]
    last[ends[ends > 0] - 1] = True
    return starts, np.flatnonzero(last & ~gap) + 1, np.searchsorted(offsets, starts, "right") - 1


def spaced_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given words, each followed by one space, with the first byte and the end of each.

    Neighbouring words thus form one stretch of bytes, whatever stood between them.
    """
    lengths = ends - starts
    after = np.cumsum(lengths + 1)
    text = np.full(after[-1] if len(after) else 0, 32, np.uint8)
    body = data[spans(starts, lengths)]
    text[spans(after - lengths - 1, lengths)] = body if fold is None else fold[body]
    return text, after - lengths - 1, after - 1


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one stretch after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of every word; `fold` maps bytes first, such as to lower case."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power = _power_table(len(data) + 1)
    codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[0, : len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * power[1, starts])


def shingle_keys(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted keys, row in the upper 20 bits and shingle hash in the lower 44.

    One key per run of `size` words, repeats included. A text of fewer words is
    one shingle of all its words; a text without words has none.
    """
    starts, ends, rows = find_words(data, offsets)
    if not len(rows):
        return np.empty(0, np.uint64)
    words = hash_words(data, starts, ends)
    weights = _power_table(size)[0, :size]
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        whole += words[k : k + len(whole)] * weights[k]
    inside = rows[: len(whole)] == rows[size - 1 :] if len(whole) else np.empty(0, bool)
    per_row = np.bincount(rows, minlength=len(offsets) - 1)
    short = per_row[rows] < size
    firsts = np.flatnonzero(short & np.r_[True, rows[1:] != rows[:-1]])
    few = np.array([(words[i : i + per_row[rows[i]]] * weights[: per_row[rows[i]]]).sum() for i in firsts], np.uint64)
    hashes = mix(np.concatenate([whole[inside], few])) & HASH_MASK
    owner = np.concatenate([rows[: len(whole)][inside], rows[firsts]]).astype(np.uint64)
    return np.sort(owner << ROW_SHIFT | hashes)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[at], np.diff(np.r_[at, len(keys)])
