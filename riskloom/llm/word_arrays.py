"""Words and shingles of Arrow text columns as NumPy hash arrays.

Texts are read straight from the Arrow buffers, so no Python string is made
per word. A word is a maximal run of bytes other than space and the ASCII
controls tab to carriage return, with A-Z lower-cased; it is represented by a
64-bit hash. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
U = np.uint64
_PRIME = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += U(32)
_FOLD += U(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, U), np.ones(1, U))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> U(30))) * U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U(27))) * U(0x94D049BB133111EB)
    return values ^ (values >> U(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        length = max(size, SLICE_BYTES)
        tables = []
        for factor in (_PRIME, pow(_PRIME, -1, 1 << 64)):
            steps = np.full(length, U(factor))
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if length > SLICE_BYTES:  # one very long text: use the tables once
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, row offsets) for runs of whole texts.

    A run holds at most ``SLICE_BYTES`` bytes unless a single text is longer.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's offsets into them."""
    starts, ends, word_offsets = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, U), word_offsets
    return mix(substring_hashes(data, starts, ends)), word_offsets


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges, A-Z lower-cased, from one running sum."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, U)
    sums[0] = 0
    np.cumsum(_FOLD[data] * powers[:len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's offsets into them."""
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = _SEPARATOR[data]
    inside = ~edge[1:-1]
    opens = inside & edge[:-2]
    closes = inside & edge[2:]
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    heads, tails = offsets[filled], offsets[filled + 1] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``size`` consecutive words per text, and their offsets.

    A text with fewer words has its whole sequence as the only shingle, and a
    text without words has none.
    """
    rolled = np.zeros(max(len(words) - size + 1, 0), U)
    for step in range(size):
        rolled = rolled * U(0xD6E8FEB86659FD93) + words[step:step + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= size:
            found = rolled[start:end - size + 1]
            found = np.sort(found)
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif end > start:
            whole = 0
            for word in words[start:end].tolist():
                whole = (whole * 0xD6E8FEB86659FD93 + word + end - start) & 0xFFFFFFFFFFFFFFFF
            sets.append(mix(np.array([whole ^ 0x5851F42D4C957F2D], U)))
        else:
            sets.append(np.zeros(0, U))
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else np.zeros(0, U)), np.r_[0, np.cumsum(lengths)]


def binary_column(rows: np.ndarray) -> pa.Array:
    """A 2-D byte array as a binary column with one value per row."""
    rows = np.ascontiguousarray(rows).view(np.uint8)
    width = rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def byte_rows(column: pa.Array, width: int) -> np.ndarray:
    """The inverse of :func:`binary_column` for values of one width."""
    if not len(column):
        return np.zeros((0, width), np.uint8)
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(len(column), width)
