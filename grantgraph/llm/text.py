"""Words and shingles of text columns, worked out on whole Arrow batches with numpy.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return; A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

PIECE_BYTES = 1 << 18  # texts are worked on in pieces of about this size, whole rows each
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit of the input."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
WORD_CODES = BYTE_CODES[LOWER]
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64; kept for the next batch."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _tables[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


class RangeHashes:
    """64-bit hashes of any byte ranges of one buffer, from one pass over it."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def pieces(texts: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``size`` bytes.

    Yields the first row of the run, its bytes, and the offsets of its rows in them (one more
    than there are rows). NULL texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, in order; words never cross rows.

    ``space`` tells which byte values separate words.
    """
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~space[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, RangeHashes(data, WORD_CODES).of(starts, ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the bounds of each row's shingles.

    ``bounds`` are the positions of each row's first word and the end. A row with fewer words
    has its whole sequence as its one shingle; a row without words has none.
    """
    counts = np.diff(bounds)
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(out_counts)))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], out_counts) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), out_counts)
    out = length.astype(np.uint64)
    for k in range(size):
        there = k < length
        at = np.where(there, first + k, 0)
        out = np.where(there, out * np.uint64(_BASE) + hashes[at] if len(hashes) else out, out)
    return mix(out), out_bounds


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in rising order."""
    for _, data, offsets in pieces(texts):
        starts, _, hashes = words(data, offsets)
        values, bounds = shingles(hashes, np.searchsorted(starts, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(values[a:b])
