"""Words and word windows of many texts at once, as numpy arrays.

The corpus operators compare texts by their words: runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return. These
helpers work on the byte buffers of Arrow string columns, so a task spends a
few nanoseconds per byte instead of building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's memory unless one text is longer.
SLICE_BYTES = 3 << 20
#: Rows handled at once.
SLICE_ROWS = 2000

#: The bytes between words.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_rng = np.random.default_rng(20240229)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS,
                ) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    filled = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = filled[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(filled, before + max_bytes, "right")))
        upto = min(upto, at + max_rows)
        yield batch.slice(at, upto - at)
        at = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row starts; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes ``data[start:end]``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    left = end - start
    # The length is scrambled by itself, so that a NUL at the end changes the hash.
    out = mix(mix(left.astype(np.uint64)) + (eight[start] & _FIRST_BYTES[np.minimum(left, 8)]))
    at = np.flatnonzero(left > 8)
    done = 8
    while len(at):
        rest = eight[start[at] + done] & _FIRST_BYTES[np.minimum(left[at] - done, 8)]
        out[at] = mix(out[at] * _PLACES[0] + rest)
        done += 8
        at = at[left[at] > done]
    return out


@dataclass
class Words:
    """Words of consecutive rows: byte range and hash of each, first word of each row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(column: pa.Array, lower: bool = False, white: np.ndarray = WHITE) -> Words:
    """Words of every row; ``lower`` folds A-Z before hashing.

    ``white`` says of each byte whether it separates words.
    """
    data, offsets = text_bytes(column)
    inside = ~white[data]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = row_starts[1:] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if lower:
        data = _LOWER[data]
    return Words(data, start, end, run_hashes(data, start, end),
                 np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, rows ignored.

    The result has ``len(hashes) - size + 1`` entries; callers drop those that
    reach into the next row.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n] * _PLACES[0]
    for k in range(1, size):
        out += hashes[k:k + n] * _PLACES[k]
    out += np.uint64(size)
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions whose window of ``size`` words stays within its row."""
    total = int(first[-1])
    keep = np.ones(max(0, total - size + 1), dtype=bool)
    for back in range(1, size):
        at = first[1:-1] - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    return keep
