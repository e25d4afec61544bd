"""Aligning the tokens that two tokenizers make of the same texts.

Tokens of both sides are byte ranges.  Sorted by start, a group ends where the
next token starts at or beyond the largest end so far; within a group, every
place where a token starts holds exactly one overlapping pair.

Both tokenizers leave the space before a word to that word, so a text is cut
there, and each different part is encoded and aligned once per block of texts.
Blocks then ask the whole corpus how often each pair of ids is linked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from pointmine.llm.byte_pairs import NEWER, PIECES, Vocabulary, pieces

#: Characters of text aligned together.
BLOCK = 6_000_000
#: Characters from which a part is encoded alone.
LONG_PART = 200
#: Spaces before which a text may be cut: those that follow a character other than white space and do not end the text.
CUT = re.compile(r" (?<=\S )(?!\Z)")
#: White space that makes some space no place to cut.
UNEVEN = re.compile(r"\s |\A | \Z")
#: Written after a token: another token of its side follows, the other side follows, the group ends.
MARKS = (",", "|", ";")

REPORT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"


@dataclass
class Tokenizers:
    """Two vocabularies: `a` a byte-level one (tokenizer file), `b` the content of a SentencePiece model that adds a space."""

    a: Vocabulary
    b: bytes

    @classmethod
    def read(cls, a: str, b: str) -> Tokenizers:
        with open(b, "rb") as file:
            return cls(Vocabulary.read(a), file.read())

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        """Joins pairs by the id they make, which is their rank in these vocabularies."""
        made = [new for _, new in sorted(self.a.merges.values())]
        if made != sorted(made):
            raise ValueError("token ids do not follow the order of the merges")
        special = set(self.a.specials.values())
        return tiktoken.Encoding("a", pat_str=PIECES.pattern, mergeable_ranks={t: i for i, t in enumerate(self.a.tokens) if i not in special and t}, special_tokens={})

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.b)

    @cached_property
    def b_tokens(self) -> list[bytes]:
        model = self._pieces
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece goes on after a space, so texts cannot be cut there")
        return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode_a(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts, and how many each part has; special texts are plain text."""
        plain = np.array([len(p) <= LONG_PART and not p[-1].isspace() and (p.isascii() or not NEWER.search(p)) for p in parts], bool)
        together = [p for p, own in zip(parts, plain.tolist(), strict=True) if own]
        ids = np.array(self._fast.encode_ordinary("".join(together)), np.int64)
        ends = np.cumsum(np.array(list(map(len, map(str.encode, together))), np.int64))
        counts = np.zeros(len(parts), np.int64)
        counts[plain] = np.diff(np.searchsorted(np.cumsum(self.a_sizes[ids]), ends, "right"), prepend=0)
        alone = np.flatnonzero(~plain)
        if not len(alone):
            return ids, counts
        cut = [pieces(parts[i]) for i in alone]
        known = list({piece for own in cut for piece in own})
        merged = dict(zip(known, self.a.merge([p.encode() for p in known]), strict=True))
        others = [[x for piece in own for x in merged[piece]] for own in cut]
        counts[alone] = list(map(len, others))
        out = np.empty(counts.sum(), np.int64)
        mine = np.repeat(plain, counts)
        out[mine], out[~mine] = ids, np.array([x for own in others for x in own], np.int64)
        return out, counts

    def encode_b(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same with the other vocabulary; it adds the space that each part starts with."""
        found = self._pieces.encode([p[1:] for p in parts], num_threads=1)
        counts = np.array(list(map(len, found)), np.int64)
        return np.array([x for own in found for x in own], np.int64), counts

    @cached_property
    def a_sizes(self) -> np.ndarray:
        return np.array(list(map(len, self.a.tokens)), np.int64)

    @cached_property
    def b_sizes(self) -> np.ndarray:
        return np.array(list(map(len, self.b_tokens)), np.int64)


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the tokens of side 0 and 1, which cover the same bytes without gaps.

    Returns the order by start, the group of each token in that order, and the
    tokens of side 0 and of side 1 in every overlapping pair.
    """
    order = np.lexsort((side, starts))
    first, reach, side = starts[order], np.maximum.accumulate(ends[order]), side[order]
    opens = np.ones(len(order), bool)
    opens[1:] = first[1:] >= reach[:-1]
    place = np.arange(len(order))
    latest = [np.maximum.accumulate(np.where(side == own, place, 0)) for own in (0, 1)]
    last = np.append(first[1:] != first[:-1], True)[: len(order)]  # of the tokens that start at one place
    return order, np.cumsum(opens) - 1, order[latest[0][last]], order[latest[1][last]]


@dataclass
class Aligned:
    """Tokens of parts of text; `ids` to `group` have one entry per token, by group, side and start.

    Offsets count the bytes of all parts that are whole: those that both sides
    give back byte for byte.  Other parts have no tokens.
    """

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    ids: np.ndarray
    side: np.ndarray
    start: np.ndarray
    end: np.ndarray
    group: np.ndarray
    pairs: np.ndarray  # a << 32 | b of each link, by part


def align_parts(parts: list[str], tokenizers: Tokenizers) -> Aligned:
    """Encode parts of text, each starting with a space, on both sides and align the tokens."""
    raw = list(map(str.encode, parts))
    sides, whole = [], np.ones(len(parts), bool)
    for encode, tokens in ((tokenizers.encode_a, tokenizers.a.tokens), (tokenizers.encode_b, tokenizers.b_tokens)):
        ids, counts = encode(parts)
        given = list(map(tokens.__getitem__, ids.tolist()))
        ends = np.cumsum(counts).tolist()
        whole &= [b"".join(given[i:j]) == own for i, j, own in zip([0, *ends], ends, raw)]
        sides.append((ids, counts))
    columns = []
    for side, ((ids, counts), length) in enumerate(zip(sides, (tokenizers.a_sizes, tokenizers.b_sizes), strict=True)):
        ids = ids[np.repeat(whole, counts)]
        counts *= whole
        ends = np.cumsum(length[ids])
        columns.append((ids, ends - length[ids], ends, np.full(len(ids), side), np.repeat(np.arange(len(parts)), counts)))
    ids, starts, ends, side, part = map(np.concatenate, zip(*columns, strict=True))
    order, group, left, right = coalesce(starts, ends, side)
    per_group = np.lexsort((starts[order], side[order], group))
    group, order = group[per_group], order[per_group]
    opened = order[np.diff(group, prepend=-1) > 0]
    size = len(parts)
    return Aligned(
        whole, sides[0][1], sides[1][1], np.bincount(part[opened], minlength=size), np.bincount(part[left], minlength=size),
        ids[order], side[order], starts[order], ends[order], group, ids[left] << 32 | ids[right],
    )


def parts_of(text: str) -> list[str]:
    """The text after a space, cut before words."""
    return [" " + part for part in (CUT.split(text) if UNEVEN.search(text) else text.split(" "))]


@lru_cache(maxsize=2)
def _written(size: int) -> list[str]:
    """Ids below `size` followed by each mark."""
    return [f"{i}{mark}" for mark in MARKS for i in range(size)]


def written_groups(found: Aligned, size: int) -> list[str]:
    """Groups of each part as `a1,a2|b1;`."""
    same_group = np.append(found.group[1:] == found.group[:-1], False)[: len(found.group)]
    same_side = np.append(found.side[1:] == found.side[:-1], False)[: len(found.group)]
    mark = np.where(same_group, np.where(same_side, 0, 1), 2)
    tokens = list(map(_written(size).__getitem__, (mark * size + found.ids).tolist()))
    ends = np.cumsum(found.n_a + found.n_b).tolist()
    return ["".join(tokens[i:j]) for i, j in zip([0, *ends], ends)]


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed byte by byte of their places, after their count."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 4 * size, "zstd", asbytes=True) if size else b""
    return np.frombuffer(planes, np.uint8).reshape(4, size).T.copy().view("<u4").ravel().astype(np.int64)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of values, given the lengths of the runs."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
PER_TEXT = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
#: A block of texts: results per text, the numbers of its parts, the pairs of each different part, and the different pairs.
BLOCKS = pa.schema(
    [("block", pa.int64()), *((c, _LONGS) for c in PER_TEXT), ("groups_sha256", pa.list_(pa.string()))]
    + [(c, pa.binary()) for c in ("words", "word_counts", "links", "link_counts")]
    + [("a", _INTS), ("b", _INTS), ("n", _LONGS)]
)


def _block(number: int, ids: list[int | None], texts: list[str | None], tokenizers: Tokenizers) -> pa.RecordBatch:
    cut = [parts_of(text) if text else [] for text in texts]
    parts = list(dict.fromkeys(part for own in cut for part in own))
    places = dict(zip(parts, range(len(parts)), strict=True))
    found = align_parts(parts, tokenizers)
    groups = written_groups(found, max(len(tokenizers.a.tokens), len(tokenizers.b_tokens)))

    kept = [list(map(places.__getitem__, own)) for own in cut]
    if not found.whole.all():
        bad = set(np.flatnonzero(~found.whole).tolist())
        kept = [own if bad.isdisjoint(own) else [] for own in kept]
    words, counts = np.array([x for own in kept for x in own], np.int64), np.array(list(map(len, kept)), np.int64)
    digests = [hashlib.sha256("".join(map(groups.__getitem__, own))[:-1].encode()).hexdigest() if own else "" for own in kept]

    pairs, link = np.unique(found.pairs, return_inverse=True)
    times = np.repeat(np.bincount(words, minlength=len(parts)), found.n_links)
    columns = [
        [number], [ids], *([sums(own[words], counts)] for own in (found.n_a, found.n_b, found.n_groups, found.n_links)), [digests],
        [packed(words)], [packed(counts)], [packed(link)], [packed(found.n_links)],
        [pairs >> 32], [pairs & 0xFFFFFFFF], [np.bincount(link, times, len(pairs)).astype(np.int64)],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, BLOCKS.types, strict=True)], schema=BLOCKS)


def _pairs(rows: pa.Table) -> pa.Table:
    """The different pairs of a block and how often each is linked there."""
    a, b, n = (rows.column(c).combine_chunks().flatten() for c in ("a", "b", "n"))
    block = pa.array(np.full(len(a), rows.column("block")[0].as_py(), np.int64))
    return pa.table([block, pa.array(np.arange(len(a), dtype=np.int32)), a, b, n], ["block", "place", "a", "b", "n"])


def _texts(rows: pa.Table, known: pa.Table) -> pa.Table:
    """The texts of a block, given what the corpus knows of its pairs."""
    order = np.argsort(known.column("place").to_numpy())
    count = known.column("total").to_numpy()[order]
    best = (known.column("total").to_numpy() == known.column("most").to_numpy())[order]
    words, word_counts, links, link_counts = (unpacked(rows.column(c)[0].as_py()) for c in ("words", "word_counts", "links", "link_counts"))
    out = {c: rows.column(c).combine_chunks().flatten() for c in [*PER_TEXT, "groups_sha256"]}
    out["n_best"], out["count_sum"] = (pa.array(sums(sums(own[links], link_counts)[words], word_counts)) for own in (best.astype(np.int64), count))
    return pa.table(out)


def alignment_report(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of both sides line up in every whole text (doc_id, text).

    One row per row of `docs`: doc_id; n_a, n_b, n_groups and n_links; n_best,
    the links whose pair of ids is linked in the corpus as often as any pair with
    the same second id; count_sum, the corpus-wide counts of all its links; and
    groups_sha256, of the groups as `a1,a2|b1;a3|b2,b3`.  A text that is null or
    empty, or that one side does not give back byte for byte, has no tokens:
    zeros and an empty digest.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK:
                    yield _block(number, ids, texts, sent.value)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _block(number, ids, texts, sent.value)

    found = docs.select("doc_id", "text").mapInArrow(blocks, from_arrow_schema(BLOCKS)).groupBy("block")
    pairs = found.applyInArrow(_pairs, "block bigint, place int, a int, b int, n bigint")
    totals = pairs.select("block", "place", "b", F.sum("n").over(Window.partitionBy("a", "b")).alias("total"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # a row per id of a vocabulary
    known = totals.join(F.broadcast(most), "b").select("block", "place", "total", "most")
    return found.cogroup(known.groupBy("block")).applyInArrow(_texts, REPORT)


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Groups of aligned tokens of every whole text: one row (doc_id, groups) per row of `docs` (doc_id, text).

    A group has the byte range of a space and the text that its tokens share,
    and the ids on both sides.  Texts without tokens, as for `alignment_report`,
    have no groups.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.slice(first, 100)
                groups = _groups(part.column("text").to_pylist(), sent.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), groups], ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, groups array<struct<start bigint, end bigint, a array<int>, b array<int>>>")


def _groups(texts: list[str | None], tokenizers: Tokenizers) -> pa.Array:
    cut = [parts_of(text) if text else [] for text in texts]
    found = align_parts([part for own in cut for part in own], tokenizers)
    if not found.whole.all():
        whole = np.split(found.whole, np.cumsum(list(map(len, cut)))[:-1])
        cut = [own if good.all() else [] for own, good in zip(cut, whole, strict=True)]
        found = align_parts([part for own in cut for part in own], tokenizers)
    counts = np.array(list(map(len, cut)), np.int64)
    per_text = sums(found.n_groups, counts)
    sizes = np.array([sum(len(p.encode()) for p in own) for own in cut], np.int64)
    firsts = np.repeat(np.cumsum(sizes) - sizes, per_text)
    opens = np.flatnonzero(np.diff(found.group, prepend=-1))
    starts = found.start[opens]
    ends = np.append(starts[1:], sizes.sum())[: len(starts)]
    sides = []
    for side in (0, 1):
        own = np.bincount(found.group[found.side == side], minlength=len(opens))
        sides.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(own)), pa.int32()), pa.array(found.ids[found.side == side], pa.int32())))
    rows = pa.StructArray.from_arrays([pa.array(starts - firsts), pa.array(ends - firsts), *sides], ["start", "end", "a", "b"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), rows)
