"""Find and hash the words of many texts at once with numpy.

A word is a run of characters other than space, tab and the line breaks
``\\x0a`` to ``\\x0d``.  All of these are single bytes in UTF-8, so words are
found in the bytes of an Arrow string column without building a Python
string for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes whose prefix sums are held at once.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each row starts
    (one more than rows).  A null reads as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), rows


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of at most ``size`` bytes each; a longer row
    stands alone."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions at which words start and end, and the number of the
    first word of each row (one more than rows)."""
    low, high = int(offsets[0]), int(offsets[-1])
    white = np.ones(high - low + 2, bool)
    white[1:-1] = WHITE[data[low:high]]
    edge = np.zeros(high - low + 1, bool)
    edge[offsets - low] = True
    starts = np.flatnonzero(~white[1:-1] & (white[:-2] | edge[:-1]))
    ends = np.flatnonzero(~white[1:-1] & (white[2:] | edge[1:])) + 1
    return starts + low, ends + low, np.searchsorted(starts, offsets - low)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from differences of prefix sums."""
    out, word = np.empty(len(starts), np.uint64), 0
    most = min(BLOCK, int(ends[-1] - starts[0])) if len(starts) else 0
    forward, back = powers(BASE, most), powers(pow(BASE, -1, 2**64), most)
    while word < len(starts):
        low = int(starts[word])
        stop = max(word + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        length = int(ends[stop - 1]) - low
        scale = forward[:length] if length <= most else powers(BASE, length)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low : low + length]] * scale, out=sums[1:])
        first, last = starts[word:stop] - low, ends[word:stop] - low
        out[word:stop] = mix((sums[last] - sums[first]) * back[first])
        word = stop
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for step in range(size):
        out = out * np.uint64(BASE) + hashes[step : step + count]
    return mix(out)
