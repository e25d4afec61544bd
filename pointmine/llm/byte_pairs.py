"""Byte-pair encoding and decoding with a public vocabulary.

Frequent words of the corpus are encoded once and kept, with their token ids,
in an automaton that all tasks map into memory.  A word that is not in it is
merged pair by pair, so the ids are those of the full algorithm for every text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from pointmine.llm.arrays import text_slices, words
from pointmine.llm.corpus import saved
from pointmine.llm.lexicon import Lexicon, compile_lexicon, mapped, share

#: How byte-level vocabularies cut a text into pieces that are merged on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From U+0530 on, scripts hold letters that are newer than the tokenizer library's Unicode tables.
NEWER = re.compile("[\u0530-\U0010ffff]")
#: Bytes of text whose words a task counts before it sends them.
COUNTED_BYTES = 6_000_000
#: Bytes from which a piece is merged alone.
LONG = 200
#: Pieces remembered by a task, about 350 bytes each.
REMEMBERED = 200_000


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Token bytes by id, the id of each byte, merges as (left, right) -> (rank, id), and special texts."""

    tokens: list[bytes]
    bytes_: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a byte-level tokenizer file (JSON)."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        names, ids = byte_names(), content["model"]["vocab"]
        specials = {x["content"]: x["id"] for x in content["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *specials.values()]))
        for name, number in ids.items():
            tokens[number] = bytes(names[c] for c in name)
        for name, number in specials.items():
            tokens[number] = name.encode()
        pairs = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in content["model"]["merges"]]
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        own = {b: ids[c] for c, b in names.items()}
        return cls(tokens, [own[b] for b in range(256)], merges, specials)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece: join its leftmost pair of lowest rank until no pair can be joined.

        All pieces take one step at a time together; long ones go alone.
        """
        long = {i: self._merge_long([self.bytes_[b] for b in p]) for i, p in enumerate(pieces) if len(p) > LONG}
        sizes = np.array([0 if i in long else len(p) for i, p in enumerate(pieces)], np.int64)
        ids = np.array(self.bytes_)[np.frombuffer(b"".join(p for p in pieces if len(p) <= LONG), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        keys, ranks, joined = self.table
        none = len(self.merges)

        def ranked(i: np.ndarray) -> np.ndarray:
            """Rank of the pair that starts at each place."""
            j = np.minimum(i + 1, len(ids) - 1)
            pair = ids[i] << 32 | ids[j]
            at = np.minimum(np.searchsorted(keys, pair), none - 1)
            return np.where((keys[at] == pair) & (piece[i] == piece[j]) & (i != j), ranks[at], none)

        rank = ranked(np.arange(len(ids)))
        done_pieces, done_ids = [piece[:0]], [ids[:0]]
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            low = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = low == none
            if over.any():
                done_pieces.append(piece[over])
                done_ids.append(ids[over])
                ids, piece, rank, low = ids[~over], piece[~over], rank[~over], low[~over]
            at = np.flatnonzero(rank == low)
            at = at[np.diff(piece[at], prepend=-1) != 0]  # the leftmost of each piece
            ids[at] = joined[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, piece, rank = ids[keep], piece[keep], rank[keep]
            at -= np.arange(len(at))  # one symbol less for every join before
            rank[at] = ranked(at)
            left = at[at > 0] - 1
            rank[left] = ranked(left)
        piece, ids = np.concatenate(done_pieces), np.concatenate(done_ids)
        order = np.argsort(piece, kind="stable")
        ends = np.cumsum(np.bincount(piece, minlength=len(pieces))).tolist()
        flat = ids[order].tolist()
        return [long[i] if i in long else tuple(flat[a:b]) for i, (a, b) in enumerate(zip([0, *ends], ends))]

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs that can be joined, in order, with their ranks; and the id that each rank makes."""
        pairs = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        ranks, made = np.array(list(self.merges.values()), np.int64).T
        joined = np.zeros(len(pairs), np.int64)
        joined[ranks] = made
        return pairs[order], ranks[order], joined

    def _merge_long(self, ids: list[int]) -> tuple[int, ...]:
        """The same for one long piece, with a queue of its pairs."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapify(queue)
        while queue:
            _, new, i, pair = heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = ids[left], ids[after[left]]
                    if pair in self.merges:
                        heappush(queue, (*self.merges[pair], left, pair))
        return tuple(x for x in ids if x >= 0)


def pieces(text: str) -> list[str]:
    """Pieces of a text without special texts."""
    if text.isascii() or not NEWER.search(text):
        return PIECES.findall(text)
    return [text[a:b] for _, (a, b) in _splitter().pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def _splitter() -> ByteLevel:
    return ByteLevel(add_prefix_space=False)


class Encoder:
    """Encodes texts with a vocabulary and a lexicon of frequent pieces."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.specials, key=len, reverse=True))) + ")") if vocabulary.specials else None
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        cut = [self.cut(text) for text in texts]
        new = list(set().union(*cut) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*cut))
        raw = [piece.encode() for piece in new]
        places = self.lexicon.find(raw).tolist()
        self.known |= {piece: self.lexicon.of(place) for piece, place in zip(new, places, strict=True) if place >= 0}
        unseen = [i for i, place in enumerate(places) if place < 0]
        self.known |= zip([new[i] for i in unseen], self.vocabulary.merge([raw[i] for i in unseen]), strict=True)
        if self.special:
            self.known |= {text: (number,) for text, number in self.vocabulary.specials.items()}
        for own in cut:
            yield list(chain.from_iterable(map(self.known.__getitem__, own)))

    def cut(self, text: str) -> list[str]:
        if self.special is None or not any(s in text for s in self.vocabulary.specials):
            return pieces(text)
        parts = self.special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else pieces(part))]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over the whole texts of `docs`; each task sends a word once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for first, offsets, data in text_slices(batch.column("text")):
                starts, ends, hashes, _ = words(offsets, data)
                held.append((data.tobytes(), starts + size, ends + size, hashes))
                size += len(data)
                if size > COUNTED_BYTES or first + len(offsets) > len(batch):
                    yield from _counted(*zip(*held, strict=True))
                    held, size = [], 0

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(texts: tuple[bytes, ...], *found: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """Each different word with its count, from the words' starts, ends and hashes in the joined texts."""
    whole = b"".join(texts)
    starts, ends, hashes = map(np.concatenate, found)
    _, example, counts = np.unique(hashes, return_index=True, return_counts=True)
    different = pa.array([whole[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)], pa.binary()).cast(pa.string())
    yield from pa.table({"word": different, "n": counts.astype(np.int64)}).to_batches(50_000)


def frequent_words(docs: DataFrame, share_of_words: float = 1e-6) -> list[str]:
    """Words that make up at least this share of all words; so there are at most 1/share of them."""
    counts = saved(word_counts(docs).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r["word"] for r in counts.where(F.col("n") >= max(2, total * share_of_words)).select("word").toLocalIterator()]


def shared_encoder(docs: DataFrame, vocabulary: Vocabulary):
    """A function that gives each task its encoder; its lexicon holds the frequent words of `docs`."""
    spark = docs.sparkSession
    frequent = list({p.encode() for word in frequent_words(docs) for start in ("", " ") for p in pieces(start + word)})
    name = share(spark, compile_lexicon(dict(zip(frequent, vocabulary.merge(frequent), strict=True))))
    sent = spark.sparkContext.broadcast(vocabulary)

    return lambda: Encoder(sent.value, Lexicon(mapped(name)))


def text_groups(column: pa.Array, size: int = 500) -> Iterator[list[str]]:
    """Texts of a column in small lists; null counts as empty."""
    for i in range(0, len(column), size):
        yield [x or "" for x in column.slice(i, size).to_pylist()]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text: one row (doc_id, ids) per row of `docs` (doc_id, text); null text: no ids."""
    encoder = shared_encoder(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            first = 0
            for texts in text_groups(batch.column("text")):
                ids = pa.array([np.array(x, np.int32) for x in own.encode(texts)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), ids], ["doc_id", "ids"])
                first += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of token ids: (doc_id, text) from (doc_id, ids); null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(sent.value.__getitem__, x or ())).decode("utf-8", "replace") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def encoding_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    One row per row of `docs` (doc_id, text): doc_id, n_tokens, ids_sha256 (of
    the decimal ids joined by commas) and decoded_sha256 (of the decoded text in
    UTF-8).  A null text counts as empty.
    """
    encoder = shared_encoder(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        names = [str(i) for i in range(len(own.vocabulary.tokens))]
        for batch in batches:
            sizes, ids_digests, text_digests = [], [], []
            for texts in text_groups(batch.column("text")):
                for ids in own.encode(texts):
                    sizes.append(len(ids))
                    ids_digests.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                    text_digests.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
