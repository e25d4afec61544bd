"""Runs of words that repeat with a period, such as a phrase said over and over.

At every power of two, a text is cut into blocks of that many words.  A block
occurs again at a distance where the sum of squared differences is zero; these
sums come from exact convolutions (number-theoretic transforms).  A distance
that two neighbouring blocks share starts a run, which is then extended word by
word in both directions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointmine.llm.arrays import text_slices, words

#: A prime for which numbers have roots of unity of every order up to 2**27, and a generator of its units.
PRIME, GENERATOR = 2013265921, 31
#: Periods that a run holds at least, and words.
PERIODS, WORDS = 4, 6
#: Numbers transformed at once.
TRANSFORMED = 1 << 20


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order `size`, the first half."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    out, step = np.ones(1, np.uint64), pow(root, -1, PRIME) if inverse else root
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), PRIME)) % PRIME])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; row lengths are powers of two."""
    count, size = rows.shape
    out = rows.reshape(count, size, 1)  # [row, place in the smaller transforms, transform]
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        low, high = out[:, :half], out[:, half:]
        turned = (low + (PRIME - high)) % PRIME * _roots(2 * half, inverse)[:, None] % PRIME
        out = np.stack([(low + high) % PRIME, turned], axis=2).reshape(count, half, -1)
    return out.reshape(count, size)


def matches(ids: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of `size` words occur again `size` to 2*size - 1 words later: (start of the block, distance).

    `ids` goes on for 3*size numbers after the last block.  Sums are taken modulo a
    prime: none that is zero is missed, and others are told apart when runs are extended.
    """
    starts, distances = [blocks[:0]], [blocks[:0]]
    width = 2 * size  # what wraps around falls on places that are not read
    for first in range(0, len(blocks), max(1, TRANSFORMED // width)):
        own = blocks[first : first + max(1, TRANSFORMED // width)]
        window = ids[own[:, None] + np.arange(size, 3 * size)].astype(np.uint64)
        block = ids[own[:, None] + np.arange(size)].astype(np.uint64)
        padded = np.zeros((2, len(own), width), np.uint64)
        padded[0] = window
        padded[1, :, :size] = block[:, ::-1]
        spectrum = transform(padded.reshape(-1, width)).reshape(padded.shape)
        both = transform(spectrum[0] * spectrum[1] % PRIME, inverse=True) * np.uint64(pow(width, -1, PRIME)) % PRIME
        products = both[:, size - 1 : 2 * size - 1]
        squares = np.concatenate([np.zeros((len(own), 1), np.uint64), np.cumsum(window * window % PRIME, axis=1)], axis=1)
        total = (block * block % PRIME).sum(axis=1)[:, None] + squares[:, size : 2 * size] - squares[:, :size]
        row, shift = np.nonzero(total % PRIME == 2 * products % PRIME)
        starts.append(own[row])
        distances.append(shift + size)
    return np.concatenate(starts), np.concatenate(distances)


def agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many numbers two arrays have in common from the start."""
    size, step = min(len(left), len(right)), 16
    done = 0
    while done < size:
        differ = left[done : min(done + step, size)] != right[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return size


def find_runs(ids: np.ndarray, following: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs as (start, end, smallest period), in order.

    `following` is the distance from each number to its next occurrence (large if
    there is none), and `longest` the length that no run exceeds.  A run holds two
    neighbouring blocks that occur again one period later, so blocks with a number
    that does not come back in time, or without such a neighbour, are left out.
    """
    size, real = 1, len(ids)
    ids = np.concatenate([ids, np.arange(real, real + 3 * max(1, longest), dtype=ids.dtype)])
    found: dict[tuple[int, int], int] = {}
    reach, period = np.zeros(real, np.int64), np.ones(real, np.int64)  # of a run around each place
    slowest = following
    while PERIODS * size <= longest:
        near = np.concatenate([[False], slowest < 2 * size, [False]])
        blocks = np.flatnonzero(near[1:-1] & (near[:-2] | near[2:])) * size
        start, distance = matches(ids, blocks, size)
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        joined = (np.diff(start) == size) & (np.diff(distance) == 0)
        first = np.append(joined, False)[: len(start)] & ~np.append(False, joined)[: len(start)]
        start, distance = start[first], distance[first]
        new = (reach[start] < start + distance + 2 * size) | (distance % period[start] != 0)
        for at, gap in zip(start[new].tolist(), distance[new].tolist(), strict=True):
            if reach[at] >= at + gap + 2 * size and gap % period[at] == 0:
                continue  # the same run, found a moment ago
            end = at + gap + agreeing(ids[at:], ids[at + gap :])
            begin = at - agreeing(ids[:at][::-1], ids[: at + gap][::-1])
            if end - begin >= max(WORDS, PERIODS * gap):
                found[begin, end] = min(gap, found.get((begin, end), gap))
                own = slice(begin, end)
                period[own] = np.where(reach[own] < end, gap, period[own])
                reach[own] = np.maximum(reach[own], end)
        size *= 2
        slowest = np.maximum(slowest[::2], np.append(slowest[1::2], slowest[:0] if len(slowest) % 2 == 0 else [0]))
    return sorted((begin, end, gap) for (begin, end), gap in found.items())


def runs_of_texts(column: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    """For each text its runs as (first word, number of words, smallest period), by start, then period."""
    for _, offsets, data in text_slices(column):
        _, _, hashes, first = words(offsets, data)
        count, texts = len(hashes), len(offsets) - 1
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        place = np.arange(count) + np.repeat(np.arange(texts), np.diff(first))  # one number of its own between texts
        ids = np.arange(count + texts) + count
        ids[place[order]] = np.cumsum(np.append(False, ~same))[:count]
        following = np.full(count + texts, np.iinfo(np.int64).max)
        following[place[order[:-1][same]]] = place[order[1:][same]] - place[order[:-1][same]]
        out: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
        starts = first[:-1] + np.arange(texts)
        for begin, end, gap in find_runs(ids, following, int(np.diff(first).max(initial=0))):
            text = int(np.searchsorted(starts, begin, "right")) - 1
            out[text].append((begin - int(starts[text]), end - begin, gap))
        yield from (sorted(own, key=lambda run: (run[0], run[2])) for own in out)


def kept_words(text: bytes, runs: list[tuple[int, int, int]]) -> list[bytes]:
    """Words of a text without those that lie in a run after its first period."""
    own = text.split()
    if runs:
        dropped = np.zeros(len(own) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        own = [word for word, gone in zip(own, np.cumsum(dropped).tolist(), strict=False) if not gone]
    return own


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text: one row (doc_id, runs, collapsed) per row of `docs` (doc_id, text).

    A run is a stretch of words in which words one period apart are equal, holding
    at least 4 of its smallest period and 6 words, as long as it gets.  `runs` has
    its first word (from 0), its length and its period; `collapsed` is the text with
    one period left of each run, its words joined by single spaces.  A null text is
    empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            rows, collapsed = [], []
            for text, runs in zip(texts, runs_of_texts(batch.column("text")), strict=True):
                rows.append([dict(zip(("start", "length", "period"), own, strict=True)) for own in runs])
                collapsed.append(b" ".join(kept_words(text.as_py() or b"", runs)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind), pa.array(collapsed, pa.large_binary()).cast(pa.large_string()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every text in figures and digests: one row per row of `docs` (doc_id, text).

    n_runs; start, length, period and exponent_milli (length in thousandths of a
    period) of the run with most periods, the first and then the shortest period of
    equals, or nulls; runs_sha256, of a line `start,length,period` for each run; and
    collapsed_sha256, of the collapsed text.
    """
    columns = pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            rows = []
            for text, runs in zip(texts, runs_of_texts(batch.column("text")), strict=True):
                best = min(runs, key=lambda own: (-Fraction(own[1], own[2]), own[0], own[2]), default=None)
                figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
                lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
                collapsed = b" ".join(kept_words(text.as_py() or b"", runs))
                rows.append((len(runs), *figures, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()))
            found = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(found, columns.types[1:], strict=True))], schema=columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, runs_sha256 string, collapsed_sha256 string")
