"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts stay in the Arrow buffer they arrive in; words are found and hashed
without making a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time; one longer text is still handled whole.
PART_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def parts(batch: pa.RecordBatch, column: int = 1, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts hold about ``size`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + size)))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, a line feed after each text (a null one is empty), and
    where each text starts, with the total length last."""
    kind = pa.large_string()
    ended = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), pa.scalar("", kind), pa.scalar("\n", kind))
    _, offsets, data = ended.buffers()
    starts = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def byte_table(separators: bytes | range, lower: bool = True) -> np.ndarray:
    """For each byte its value inside a word, A-Z in lower case, or 0 if it
    separates words."""
    values = np.arange(256, dtype=np.uint8)
    values[0] = 255  # a byte that UTF-8 never has
    if lower:
        values[65:91] += 32
    values[list(separators)] = 0
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers at least, and their inverses.  Workers live long,
    so they keep those for usual parts only."""
    global _powers, _inverses
    if n <= len(_powers):
        return _powers, _inverses
    size = max(n, PART_BYTES + PART_BYTES // 8)
    inverse = pow(_BASE, -1, 1 << 64)
    powers = np.cumprod(np.full(size, _BASE, np.uint64)) * np.uint64(inverse)
    inverses = np.cumprod(np.full(size, inverse, np.uint64)) * np.uint64(_BASE)
    if size <= 2 * PART_BYTES:
        _powers, _inverses = powers, inverses
    return powers, inverses


def hashed_words(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, where it begins, and the number of words
    before each text."""
    inside = table[data]
    edges = np.flatnonzero(np.diff(inside != 0, prepend=False))
    begin, end = edges[::2], edges[1::2]
    return hashed_spans(inside, begin, end), begin, np.searchsorted(begin, starts)


def hashed_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, which may overlap.  Spans that
    differ in zero bytes at their end alone have equal hashes."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverses[begin])


def phrase_hashes(words: np.ndarray, count: int) -> np.ndarray:
    """The hash of the ``count`` words from each word on."""
    n = max(0, len(words) - count + 1)
    h = np.zeros(n, np.uint64)
    for i in range(count):
        h = h * np.uint64(_BASE) + words[i : i + n]
    return mix(h)
