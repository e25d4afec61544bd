"""Remove passages that repeat earlier ones, found by difference-cover anchors.

A window of WORDS words is a repeat if the same words start earlier in the
corpus.  Hashing every window of every document for a shuffle is avoided by
anchors: shorter runs of words, hashed only where the position modulo PERIOD lies
in a difference cover.  For any two positions some common shift brings both onto
the cover, so two equal windows always share an anchor at the same offset.  Only
windows around anchors that occur twice are then compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointmine.llm import chunks
from pointmine.llm.arrays import runs, text_slices, words

#: Any difference of two positions modulo PERIOD is a difference of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
_ON_COVER = np.isin(np.arange(PERIOD), COVER)


class ChunkWords:
    """Words of the texts of a chunk, with the runs of words that lie within one document."""

    def __init__(self, texts: pa.Table):
        column = texts.column("text")
        parts = [words(offsets, data) for _, offsets, data in text_slices(column)]
        self.hashes = np.concatenate([p[2] for p in parts]) if parts else np.empty(0, np.uint64)
        counts = np.concatenate([np.diff(p[3]) for p in parts]) if parts else np.empty(0, np.int64)
        self.first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.left = np.repeat(self.first[1:], counts) - np.arange(len(self.hashes))  # words from here to the end of the document
        self.place = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of a length."""
        hashes = runs(self.hashes, length)
        starts = np.flatnonzero(self.left[: len(hashes)] >= length)
        return starts, hashes[starts]

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the anchors for windows of a length."""
        starts, hashes = self.windows(length - PERIOD + 1)
        on = _ON_COVER[self.place[starts] % PERIOD]
        return starts[on], hashes[on]


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a window of `length` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    document; rows with equal doc_id count by text, then as they come.  Windows
    are judged on the texts as they are, whatever else is removed.  `length`
    must be at least PERIOD.

    Returns one row per row of `docs` (doc_id, text; a null text has no words):
    doc_id, n_words, n_removed and kept (the words that stay, joined by one
    space).
    """
    return _without_repeats(docs, length, "kept string", lambda kept: kept.decode(), pa.string())


def repeat_report(docs: DataFrame, length: int = 20) -> DataFrame:
    """Like `remove_repeats`, with kept_sha256, a digest of the words that stay, instead of the words."""
    return _without_repeats(docs, length, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest(), pa.string())


def _without_repeats(docs: DataFrame, length: int, column: str, result, kind: pa.DataType) -> DataFrame:
    if length < PERIOD:
        raise ValueError(f"windows need at least {PERIOD} words")
    texts, buckets = chunks.with_chunks(docs)

    def send_anchors(chunk: int, rows: pa.Table) -> pa.Table:
        starts, hashes = ChunkWords(rows).anchors(length)
        first, _ = chunks.firsts(hashes)
        return chunks.pack(chunk, buckets, hashes[first], starts[first])

    def send_windows(chunk: int, rows: pa.Table, shared: pa.Table) -> pa.Table:
        own = ChunkWords(rows)
        starts, hashes = own.anchors(length)
        first, group = chunks.firsts(hashes)
        known = np.isin(starts[first], chunks.told(shared))  # anchors that other chunks hold too
        before = np.zeros(len(own.hashes) + 1, np.int64)  # shared anchors before each word
        before[starts[known[group]] + 1] = 1
        before = np.cumsum(before)
        starts, hashes = own.windows(length)
        some = before[starts + PERIOD] > before[starts]
        first, _ = chunks.firsts(hashes[some])
        return chunks.pack(chunk, buckets, hashes[some][first], starts[some][first])

    def finish(_: int, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        own = ChunkWords(rows)
        starts, hashes = own.windows(length)
        first, group = chunks.firsts(hashes)
        gone = np.ones(len(starts), bool)
        gone[first] = np.isin(starts[first], chunks.told(repeats))
        change = np.zeros(len(own.hashes) + 1, np.int64)
        np.add.at(change, starts[gone], 1)
        np.add.at(change, starts[gone] + length, -1)
        removed = np.cumsum(change)[:-1] > 0
        out, ids = [], rows.column("doc_id")
        for text, a, b in zip(rows.column("text"), own.first[:-1].tolist(), own.first[1:].tolist(), strict=True):
            left = text.as_py().encode().split()
            lost = removed[a:b]
            if lost.any():
                left = [left[i] for i in np.flatnonzero(~lost).tolist()]
            out.append((b - a, int(lost.sum()), result(b" ".join(left))))
        sizes, lost, kept = zip(*out, strict=True) if out else ((), (), ())
        return pa.table([ids, pa.array(sizes, pa.int64()), pa.array(lost, pa.int64()), pa.array(kept, kind)], names=["doc_id", "n_words", "n_removed", column.split()[0]])

    shared = chunks.per_bucket(chunks.per_chunk(texts, send_anchors, chunks.PACKED), chunks.repeated)
    repeats = chunks.per_bucket(chunks.with_answers(texts, shared, send_windows, chunks.PACKED), chunks.later)
    return chunks.with_answers(texts, repeats, finish, f"doc_id bigint, n_words bigint, n_removed bigint, {column}")
