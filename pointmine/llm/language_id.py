"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, with the
counts of the bytes that followed.  A text costs, under one language, the exact
number of bits that an arithmetic coder with those frozen counts would spend:
the longest known context predicts the next byte, and a byte that it has not
seen costs an escape to the next shorter context.  The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.arrays import text_slices

#: Longest context in bytes.
ORDER = 3
#: Code lengths are whole multiples of 1/UNIT bits, so that sums do not depend on their order.
UNIT = 4096
#: What stands before the first byte of a text.
PAD = 0x20
#: Bits by which a text may cost more than its plain bytes.
SURPLUS = 32
UNKNOWN = "und"
#: Bytes of text handled at once; grams that the table lacks are looked up together.
SLICE_BYTES = 4_000_000

_SLOT_BITS = 20
_SLOT_FACTOR = np.uint32(0x9E3779B1)


def followers(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the three before it, as one number; texts are padded in front.

    Also returns where each text starts among them.
    """
    starts = offsets[:-1] + ORDER * np.arange(len(offsets) - 1)
    padded = np.full(len(data) + ORDER * (len(offsets) - 1), PAD, np.uint32)
    for start, a, b in zip(starts.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        padded[start + ORDER : start + ORDER + b - a] = data[a:b]
    grams = padded.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= padded[:-back] << np.uint32(8 * back)
    return grams, starts


@dataclass
class ContextTree:
    """Counts of one language: for each context length, (context, next byte) and context totals."""

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    kinds: list[np.ndarray]

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """From counts of whole (three bytes, next byte) numbers; shorter contexts are their sums."""
        tree = cls([], [], [], [], [])
        for order in range(ORDER + 1):
            keys, place = np.unique(grams.astype(np.uint64) & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            own = np.bincount(place, counts, len(keys))
            contexts, place, kinds = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
            tree.grams.append(keys)
            tree.counts.append(own)
            tree.contexts.append(contexts)
            tree.totals.append(np.bincount(place, own, len(contexts)))
            tree.kinds.append(kinds)
        return tree

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of each gram's last byte after its first three, in 1/UNIT bits."""
        grams = grams.astype(np.uint64)
        cost = np.zeros(len(grams))
        todo = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            keys = grams[todo] & np.uint64((1 << 8 * (order + 1)) - 1)
            at, known = _find(self.contexts[order], keys >> np.uint64(8))
            room = np.where(known, self.totals[order][at] + self.kinds[order][at], 1)
            escape = np.where(known, self.kinds[order][at], 1)
            place, seen = _find(self.grams[order], keys)
            cost[todo] -= np.log2(np.where(seen, self.counts[order][place], escape) / room)
            todo = todo[~seen]
        cost[todo] += 8
        return np.rint(cost * UNIT).astype(np.int32)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class LanguageModel:
    """Context trees of all languages, with the code lengths of their known grams in one hashed table."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.languages = sorted(trees)
        self.trees = [trees[x] for x in self.languages]
        known = np.unique(np.concatenate([t.grams[ORDER] for t in self.trees])).astype(np.uint32) if trees else np.empty(0, np.uint32)
        use = sum((np.bincount(_find(known, t.grams[ORDER].astype(np.uint32))[0], t.counts[ORDER], len(known)) for t in self.trees), np.zeros(len(known)))
        known = known[np.argsort(use, kind="stable")]  # where two share a slot, the more frequent one keeps it
        self.slot_grams = np.zeros(1 << _SLOT_BITS, np.uint32)
        self.slot_grams[0] = 1  # gram 0 belongs to slot 0, so it must not look known there
        self.slot_bits = np.zeros((len(self.trees), 1 << _SLOT_BITS), np.int32)
        slots = self.slots(known)
        self.slot_grams[slots] = known
        for bits, tree in zip(self.slot_bits, self.trees, strict=True):
            bits[slots] = tree.bits(known)

    @staticmethod
    def slots(grams: np.ndarray) -> np.ndarray:
        return (grams * _SLOT_FACTOR) >> np.uint32(32 - _SLOT_BITS)

    def code_lengths(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Bits (in 1/UNIT) that each text costs under each language: one row per text."""
        grams, starts = followers(offsets, data)
        slots = self.slots(grams)
        missed = np.flatnonzero(self.slot_grams[slots] != grams)
        rare, place = np.unique(grams[missed], return_inverse=True)
        out = np.zeros((len(offsets) - 1, len(self.trees)), np.int64)
        pads = (starts[:, None] + np.arange(ORDER)).ravel()
        for column, (tree, table) in enumerate(zip(self.trees, self.slot_bits, strict=True)):
            bits = table[slots]
            bits[missed] = tree.bits(rare)[place]
            bits[pads] = 0
            out[:, column] = np.add.reduceat(bits, starts, dtype=np.int64)
        return out

    def judge(self, column: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """Language and confidence of each text, and whether it is in a learned language at all.

        A text without a letter has `und` and 0.  One that costs more than its plain
        bytes, and SURPLUS bits on top, is in none of the languages; at most one in
        2**SURPLUS texts of a language does.
        """
        languages, scores, known = [], [], []
        for first, offsets, data in text_slices(column, SLICE_BYTES):
            lengths = self.code_lengths(offsets, data) / UNIT
            letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
            ascii_letters = letters[offsets[1:]] - letters[offsets[:-1]]
            for i, row in enumerate(lengths):
                if not len(row) or not ascii_letters[i] and not any(map(str.isalpha, column[first + i].as_py() or "")):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    known.append(False)
                else:
                    best = int(row.argmin())
                    languages.append(self.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(row[best] - row, -1000)).sum()))
                    known.append(bool(row[best] <= 8 * (offsets[i + 1] - offsets[i]) + SURPLUS))
        return languages, scores, known

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        """Language and confidence of each text; `und` and 0 for a text without a letter."""
        return self.judge(column)[:2]


_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by id, on which a model is judged and never trained."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Learn the context trees from labelled documents (doc_id, text, lang) that are not held out.

    About `per_language` documents of each language are read, chosen by a hash
    of their id; all, if there are fewer.
    """
    labelled = docs.select("doc_id", "text", "lang").where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, per_language / n)]) if found else None
    if share is None:
        return LanguageModel({})
    draw = F.pmod(F.xxhash64(F.lit("train"), F.col("doc_id")), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in sorted(set(names)):
                for _, offsets, data in text_slices(batch.column("text").filter(pa.array(names == name)), SLICE_BYTES):
                    grams, starts = followers(offsets, data)
                    keep = np.ones(len(grams), bool)
                    keep[(starts[:, None] + np.arange(ORDER)).ravel()] = False
                    keys, counts = np.unique(grams[keep], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(keys), pa.string()), "gram": keys.astype(np.int64), "n": counts.astype(np.int64)})

    rows = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, grams, counts = (rows.column(c).to_numpy() for c in ("lang", "gram", "n"))
    return LanguageModel({str(x): ContextTree.of(grams[names == x], counts[names == x]) for x in sorted(set(names.tolist()))})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text of `docs` (doc_id, text).

    Returns per row: doc_id, held_out, lang_pred (a learned language; `und` for
    a null text or one without letters, or if nothing was learned) and score,
    the share of the winner among the languages' coding probabilities (0 to 1).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
