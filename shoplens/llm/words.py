"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Tasks that look at every word of a corpus read the UTF-8 bytes of an Arrow
column directly. No Python object is made per word: word borders come from a
byte table, and the hash of a word is a difference of two prefix sums of a
polynomial over its bytes, mixed at the end. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the arrays of a task, whatever a batch holds.
PART_BYTES = 4 << 20
_BLOCK = 1 << 20
#: Bytes of a word from which it is hashed by itself.
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_IS_LINE_BREAK = np.zeros(256, bool)
_IS_LINE_BREAK[0x0A] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), wrapping; kept and grown per process."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, _BLOCK + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def text_parts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of at most PART_BYTES (or one text), with their first row."""
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, done = 0, 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, done + PART_BYTES, side="right")))
        yield first, column.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and the n + 1 borders of its texts."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or borders[-1] == borders[0]:
        return np.zeros(0, np.uint8), borders - borders[0]
    return np.frombuffer(data, np.uint8)[borders[0] : borders[-1]], borders - borders[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and Latin-1 letters in UTF-8 bytes; the length stays."""
    low = _LOWER[data]
    if len(data) > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        low[1:][capital] += 32
    return low


def spans(data: np.ndarray, borders: np.ndarray, separator: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 borders of the texts in words."""
    solid = ~separator[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    at = borders[:-1][borders[:-1] < len(data)]  # a text's border also ends a word
    begins[at] = solid[at]
    at = borders[1:][borders[1:] > 0] - 1
    ends[at] = solid[at]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, borders)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + _BLOCK, side="right")))
        block = data[a : int(ends[j - 1])]
        prefix = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(block)), out=prefix[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = mix((prefix[e] - prefix[s]) * _power_table(_BASE_INVERSE, len(block) + 1)[s])
        i = j
    # In very long words the powers can cancel out, so those are hashed one by one.
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        out[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    return out


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the n + 1 borders of its texts in words."""
    data, borders = text_bytes(column)
    if fold_case:
        data = lower_case(data)
    starts, ends, words = spans(data, borders)
    return span_hashes(data, starts, ends), words


def line_spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line that isn't empty, and the texts' borders in lines."""
    return spans(data, borders, _IS_LINE_BREAK)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive hashes; the result is shorter by size - 1."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def inside(borders: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie in one text, for ``windows`` over all texts."""
    n = int(borders[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    ok = np.ones(n + size, bool)
    for back in range(1, size):  # a window may not hold a border after its first word
        at = borders[1:-1] - back
        ok[at[at >= 0]] = False
    return ok[:n]
