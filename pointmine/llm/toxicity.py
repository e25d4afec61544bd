"""Toxicity by a classifier chain.

Categories are predicted one after the other by logistic models over the words
of a text.  Each model also gets the probabilities of the categories before it.
In training these are out-of-fold predictions, made by models that have not seen
the document, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.arrays import byte_codes, mix, text_slices, words

#: Words of most weight that a model may use, and training documents that a word needs.
FEATURES = 4000
LEAST_DOCUMENTS = 5
FOLDS = 5
#: Bytes of the word beginnings that count as words too, so that all forms of a word are known by its stem.
BEGINNINGS = (4, 5, 6, 7, 8)

#: Lower case for A-Z; other ASCII than letters and digits separates words.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)], np.uint8)


def text_words(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """The different words of each text and their beginnings, as sorted hashes."""
    plain = _PLAIN[data]
    starts, ends, hashes, first = words(offsets, plain)
    found = [hashes]
    codes, opening = byte_codes(), np.zeros(len(starts), np.uint64)
    for size in range(1, BEGINNINGS[-1] + 1):
        place = starts + size - 1
        opening = mix(opening ^ codes[plain[np.minimum(place, len(plain) - 1)]]) if len(starts) else opening
        if size in BEGINNINGS:
            found.append(np.where(place < ends, opening, hashes))
    found = np.stack(found, 1)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(found[a:b])


@dataclass
class Linear:
    """A logistic model over known words and numbers that are given besides."""

    vocabulary: np.ndarray
    weights: np.ndarray
    given: np.ndarray
    bias: float

    def logits(self, rows: Sequence[np.ndarray], given: np.ndarray) -> np.ndarray:
        out = given @ self.given + self.bias
        if len(self.vocabulary) and len(rows):
            flat = np.concatenate(rows)
            row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            column = np.minimum(np.searchsorted(self.vocabulary, flat), len(self.vocabulary) - 1)
            known = self.vocabulary[column] == flat
            out = out + np.bincount(row[known], self.weights[column[known]], len(rows))
        return out


@dataclass
class Samples:
    """Training texts as (row, column) pairs of the words that occur in enough of them."""

    row: np.ndarray
    column: np.ndarray
    hashes: np.ndarray
    count: int

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> Samples:
        flat = np.concatenate([*rows, np.empty(0, np.uint64)])
        hashes, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        common = counts >= LEAST_DOCUMENTS
        keep = common[column]
        return cls(row[keep], (np.cumsum(common) - 1)[column[keep]], hashes[common], len(rows))

    def only(self, wanted: np.ndarray) -> Samples:
        keep = wanted[self.row]
        return Samples((np.cumsum(wanted) - 1)[self.row[keep]], self.column[keep], self.hashes, int(wanted.sum()))

    def fit(self, given: np.ndarray, target: np.ndarray, steps: int = 200, decay: float = 1e-4) -> Linear:
        """Fit by gradient descent with momentum on the words that tell the classes apart best."""
        share = target.mean() if self.count else 0.0
        bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        if share in (0.0, 1.0):
            return Linear(self.hashes[:0], np.zeros(0), np.zeros(given.shape[1]), bias)
        counts = np.bincount(self.column, minlength=len(self.hashes))
        inside = np.bincount(self.column, target[self.row], len(self.hashes))
        power = (inside - counts * share) ** 2 / np.maximum(counts * share * (1 - share), 1e-9)
        usable = np.flatnonzero((counts >= LEAST_DOCUMENTS) & (power > 10))
        chosen = np.sort(usable[np.argsort(-power[usable], kind="stable")[:FEATURES]])
        n = len(chosen)
        place = np.full(len(self.hashes), -1)
        place[chosen] = np.arange(n)
        column = place[self.column]
        row, column = self.row[column >= 0], column[column >= 0]
        state = np.zeros(n + given.shape[1] + 1)
        state[-1] = bias
        speed = np.zeros_like(state)
        # Steps are scaled by how often a word occurs, so that rare telling words count as soon as common ones.
        scale = np.concatenate([self.count / (counts[chosen] + 20.0), 1 / (1 + (given**2).mean(0)), [1.0]])
        for _ in range(steps):
            logits = np.bincount(row, state[:n][column], self.count) + given @ state[n:-1] + state[-1]
            error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target
            slope = np.concatenate([np.bincount(column, error[row], n), error @ given, [error.sum()]]) / self.count
            slope[:n] += decay * state[:n]
            speed = 0.9 * speed - 0.2 * scale * slope
            state = state + speed
        return Linear(self.hashes[chosen], state[:n], state[n:-1], float(state[-1]))


@dataclass
class Chain:
    """One model per category, in order; each sees the logits of those before it."""

    categories: list[str]
    models: list[Linear]

    @classmethod
    def fit(cls, rows: Sequence[np.ndarray], targets: dict[str, np.ndarray]) -> Chain:
        samples, given = Samples.of(rows), np.empty((len(rows), 0))
        fold = np.arange(len(rows)) % FOLDS
        models = []
        for target in targets.values():
            models.append(samples.fit(given, target))
            if len(models) == len(targets):
                break
            unseen = np.zeros(len(rows))
            for k in range(FOLDS):
                seen, held = fold != k, np.flatnonzero(fold == k)
                if len(held):
                    unseen[held] = samples.only(seen).fit(given[seen], target[seen]).logits([rows[i] for i in held], given[held])
            given = np.column_stack([given, np.clip(unseen, -8, 8)])
        return cls(list(targets), models)

    def predict(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Probability of each category (column) for each text (row)."""
        given = np.empty((len(rows), 0))
        for model in self.models:
            given = np.column_stack([given, np.clip(model.logits(rows, given), -8, 8)])
        return 1 / (1 + np.exp(-given))


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, str], sample: int = 10_000) -> Chain:
    """Learn a chain from `docs` (doc_id, text) with `labels` (doc_id and the columns of `categories`).

    categories maps each category to an SQL condition on the labels; their order
    is the order of the chain.  About `sample` labelled documents are read,
    chosen by a hash of their id; all, if there are fewer.  Labels that are null
    count as not set.
    """
    known = labels.select("doc_id", *[F.coalesce(F.expr(c), F.lit(False)).cast("int").alias(n) for n, c in categories.items()]).where("doc_id IS NOT NULL")
    share = sample / max(1, known.count())
    draw = F.pmod(F.xxhash64(F.lit("train"), F.col("doc_id")), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw < share).groupBy("doc_id").agg(*[F.max(n).alias(n) for n in categories])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # as many rows as the sample has

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r.tobytes() for _, offsets, data in text_slices(batch.column("text")) for r in text_words(offsets, data)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", *categories)] + [pa.array(found, pa.binary())], ["doc_id", *categories, "words"])

    rows = texts.mapInArrow(gather, ", ".join(["doc_id bigint", *[f"`{n}` int" for n in categories], "words binary"])).toArrow().sort_by("doc_id")
    hashes = [np.frombuffer(x, np.uint64) for x in rows.column("words").to_pylist()]
    return Chain.fit(hashes, {n: rows.column(n).to_numpy().astype(float) for n in categories})


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """Probability of each category for every whole text: one row (doc_id, one column per category) per row of `docs`.

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                found = shared.value.predict(list(text_words(offsets, data)))
                ids = batch.column("doc_id").slice(first, len(found))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.T)], ["doc_id", *shared.value.categories])

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(["doc_id bigint", *[f"`{n}` double" for n in chain.categories]]))
