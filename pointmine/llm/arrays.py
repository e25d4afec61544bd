"""NumPy views of Arrow text columns, and hashes of runs of bytes or words.

A batch of texts is handled as one byte array with an offset per text, in
slices of bounded size, so that the cost per text stays small and memory does
not depend on the batch.  All hashes are 64-bit and wrap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once: few enough for their arrays to stay in a core's cache.
SLICE_BYTES = 100_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) over runs of rows with about `limit` bytes.

    A null counts as an empty text.  A text longer than the limit comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value, one to one."""
    out = values ^ (values >> U64(30))
    out *= U64(0xBF58476D1CE4E5B9)
    out ^= out >> U64(27)
    out *= U64(0x94D049BB133111EB)
    out ^= out >> U64(31)
    return out


@lru_cache(maxsize=4)
def byte_codes(blank: bytes = b"") -> np.ndarray:
    """A random 64-bit number for each byte; zero for blank ones."""
    codes = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
    codes[np.frombuffer(blank, np.uint8)] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(size, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 .. size-1 of the hash base (or of its inverse)."""
    return _powers(1 << max(12, (size - 1).bit_length()), inverse)[:size]


def words(offsets: np.ndarray, data: np.ndarray, hashed: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text: (start, end, hash) in text order, and the first word index of each text.

    The last array has one entry more than there are texts.  Without `hashed`
    the hashes are left empty.
    """
    filled = np.ones(256, bool)
    filled[np.frombuffer(SPACES, np.uint8)] = False
    inside = filled[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    closes[edges] = inside[edges]
    ends = np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts) or not hashed:
        return starts, ends, np.empty(0, U64), first
    terms = byte_codes(SPACES)[data]
    terms *= powers(len(data))
    sums = np.add.reduceat(terms, starts)
    sums *= powers(len(data), inverse=True)[starts]
    return starts, ends, mix(sums), first


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive values; shorter by length - 1.

    Runs are joined from runs of doubling length, so a run costs about
    2*log2(length) steps.
    """
    size = len(values) - length + 1
    if size <= 0:
        return np.empty(0, U64)
    out, done, block, width = None, 0, values, 1
    while True:
        if length & width:
            part = block[done : done + size]
            out = part.copy() if out is None else out * U64(pow(_BASE, width, 1 << 64)) + part
            done += width
        if done == length:
            return mix(out)
        block = block[:-width] * U64(pow(_BASE, width, 1 << 64)) + block[width:]
        width *= 2
