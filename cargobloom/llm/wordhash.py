"""Words of Arrow string columns as 64-bit hashes, computed with numpy for a whole slice of rows.

A word is a run of bytes that the chosen byte table does not map to zero. Its hash is a polynomial
over the byte values modulo 2**64, read off prefix sums, so no Python object is made per word. Runs
of k words are hashed the same way over the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Rows are worked on in slices of about this many text bytes, which bounds the memory of the arrays.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """Value of each byte in a word hash; zero marks the bytes between words."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Words are split at ASCII white space and kept unchanged.
PLAIN = byte_table(WHITE_SPACE)
#: The same with A-Z read as a-z.
FOLDED = byte_table(WHITE_SPACE, fold_case=True)
#: ASCII punctuation and control characters separate words too, and A-Z are read as a-z.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the longest table so far is kept."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each span, the same wherever the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Word hashes of some rows; first[r]:first[r + 1] are the words of row r, start and end their bytes in data."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    values: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hash of the first `size` bytes of each word."""
        return _spans(self.values, self.start, np.minimum(self.end, self.start + size))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the k words from each position on, and whether they all lie in one row."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        at = np.arange(n)
        row_end = np.repeat(self.first[1:], self.counts())[:n]
        return self.spans(at, at + k), at + k <= row_end

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words start:end for each pair of positions."""
        return _spans(self.hashes, start, end)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """The text of each row's kept words, joined by one space."""
        kept = np.flatnonzero(keep)
        row = np.repeat(np.arange(len(self.first) - 1), self.counts())[kept]
        last = np.ones(len(kept), bool)
        last[:-1] = row[1:] != row[:-1]
        length = self.end[kept] - self.start[kept] + ~last  # with the byte after it, unless it ends the row
        edge = np.zeros(len(self.data) + 1, np.int8)
        edge[self.start[kept]] += 1
        np.subtract.at(edge, self.start[kept] + length, 1)
        data = self.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
        ends = np.cumsum(length)
        data[ends[~last] - 1] = ord(" ")
        offsets = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(self.first)))].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(self.first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def read_words(column: pa.Array, table: np.ndarray) -> Words:
    """Words of each row of a string column; null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    values = table[data]
    inside = values != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_spans(values, start, end), np.searchsorted(start, offsets), start, end, data, values)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about SLICE_BYTES of text each; one longer text is a run of its own."""
    text = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset + 1 : text.offset + len(text) + 1]
    at = 0
    while at < len(batch):
        begin = ends[at - 1] if at else np.frombuffer(text.buffers()[1], np.int64)[text.offset]
        to = max(at + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to
