"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints that differ in few bits meet in the middle: both can reach a
common variant by flipping about half of those bits each.  So every fingerprint
emits its variants, equal variants are brought together, and what collides is
checked.  With an odd limit one side must flip one bit more; as such a pair
differs in parity, only fingerprints with an odd number of ones do.  Of three
bits two always lie in the same half of the fingerprint, so flipping two bits of
one half is enough.

Variants are shuffled by their first 16 bits and spelled out only on arrival:
a fingerprint is sent once for all its variants with the same first bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.components import connected_components, local_roots
from pointmine.llm.corpus import saved

ROUTE_BITS = 16
#: Variants spelled out at once.
VARIANTS = 4_000_000
_LOW = 64 - ROUTE_BITS


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over the hashes of all runs of `shingle` words, A-Z in lower case; no word: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(seed)), np.uint64, len(starts))
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, simhash) of every row of `docs` (doc_id, text); a null text is empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or b"", shingle) for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, simhash bigint")


def flips(bits: range, most: int) -> np.ndarray:
    """Masks of up to `most` (0 to 2) of these bits; two bits only from one half of the fingerprint."""
    masks = [0]
    if most >= 1:
        masks += [1 << i for i in bits]
    if most >= 2:
        masks += [1 << i | 1 << j for i, j in combinations(bits, 2) if i // 32 == j // 32]
    return np.array(masks, np.uint64)


def reach(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """How many bits each fingerprint flips: half the limit, rounded up for an odd number of ones."""
    return np.where(np.bitwise_count(prints) % 2 == 1, (most_bits + 1) // 2, most_bits // 2)


def spelled(prints: np.ndarray, routes: np.ndarray, most_bits: int, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variants that have their route's first bits: (variant, index of its fingerprint, bits flipped)."""
    turned = (prints >> np.uint64(_LOW)) ^ routes.astype(np.uint64)
    used = np.bitwise_count(turned).astype(np.int64)
    bases = prints ^ (turned << np.uint64(_LOW))
    left = reach(prints, most_bits) - used
    # Of two flipped bits, the second must lie in the half of the first, which holds the route.
    near = np.array([m for m in flips(range(_LOW), 1) if m == 0 or m >= 1 << 32], np.uint64)
    out = []
    for kind, masks in (
        (left == 0, flips(range(_LOW), 0)),
        ((left == 1) & (used == 0), flips(range(_LOW), 1)),
        ((left == 1) & (used == 1), near),
        (left == 2, flips(range(_LOW), 2)),
    ):
        rows = np.flatnonzero(kind)
        step = max(1, VARIANTS // len(masks))
        for some in (rows[i : i + step] for i in range(0, len(rows), step)):
            made = (bases[some][:, None] ^ masks).ravel()
            index = np.repeat(some, len(masks))
            turns = np.tile(np.bitwise_count(masks), len(some)) + used[index]
            if parts > 1:
                own = made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
                own = own % np.uint64(parts) == part
                made, index, turns = made[own], index[own], turns[own]
            out.append((made, index, turns))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (prints[:0], used[:0], used[:0])


def collisions(prints: np.ndarray, routes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints within the limit that join all that meet at some variant.

    Whoever flips at most half the limit is near to everyone at its variant, so
    one such fingerprint is linked to all others there.  Two that both flipped
    more meet, if they are near enough, at another variant.
    """
    total = int((len(flips(range(_LOW), 2)) * (reach(prints, most_bits) >= 2) + _LOW).sum()) if len(prints) else 0
    parts = 1 + total // (4 * VARIANTS)
    firsts, others = [], []
    for part in range(parts):
        made, index, turns = spelled(prints, routes, most_bits, part, parts)
        order = np.argsort(made)
        met = np.zeros(len(order) + 1, bool)  # equal to the one before
        met[1:-1] = made[order[1:]] == made[order[:-1]]
        shared = met[:-1] | met[1:]
        order = order[shared]
        group = np.cumsum(~met[:-1])[shared]
        order = order[np.lexsort((turns[order], group))]
        opens = np.flatnonzero(np.diff(group, prepend=-1))
        first = np.repeat(order[opens], np.diff(np.append(opens, len(order))))
        a, b = index[first], index[order]
        near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= most_bits)
        firsts.append(a[near])
        others.append(b[near])
    return np.concatenate(firsts), np.concatenate(others)


def _check_limit(most_bits: int) -> None:
    if most_bits > 3:
        raise ValueError(f"most_bits is {most_bits}, but only pairs within 3 bits are all found")


def near_links(groups: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (a, b) between documents that join all fingerprints within `most_bits`.

    `groups` has one row (simhash, doc_id) for each different fingerprint.
    """
    _check_limit(most_bits)
    tops = {n: flips(range(ROUTE_BITS), 0 if not n else n) for n in range((most_bits + 1) // 2 + 1)}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, docs = (batch.column(c).to_numpy() for c in ("simhash", "doc_id"))
            far = reach(prints.view(np.uint64), most_bits)
            for n, masks in tops.items():
                rows = np.flatnonzero(far == n)
                for some in (rows[i : i + 2000] for i in range(0, len(rows), 2000)):
                    routes = ((prints[some].view(np.uint64) >> np.uint64(_LOW))[:, None] ^ masks).ravel().astype(np.int32)
                    yield pa.RecordBatch.from_pydict({"route": routes, "simhash": np.repeat(prints[some], len(masks)), "doc_id": np.repeat(docs[some], len(masks))})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (*batches, None):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < 200_000:
                    continue
            if not held:
                return
            rows = pa.Table.from_batches(held).combine_chunks()
            routes = rows.column("route").to_numpy()
            done = len(rows) if batch is None else int(np.searchsorted(routes, routes[-1]))  # the last route may go on
            prints = rows.column("simhash").to_numpy().view(np.uint64)[:done]
            docs = rows.column("doc_id").to_numpy()[:done]
            a, b = collisions(prints, routes[:done], most_bits)
            if len(a):
                nodes, roots = local_roots(docs[a], docs[b])
                yield pa.RecordBatch.from_pydict({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
            held = rows.slice(done).to_batches()

    sent = groups.mapInArrow(send, "route int, simhash bigint, doc_id bigint")
    return sent.repartition("route").sortWithinPartitions("route").mapInArrow(meet, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most `most_bits` bits, 3 or fewer.

    Returns one row per row of `docs` (doc_id, text): doc_id, fingerprint (16
    hexadecimal digits) and component_id, the smallest doc_id of the group.
    Null and empty texts have fingerprint zero and are linked like others.
    """
    _check_limit(most_bits)
    rows = saved(fingerprints(docs, shingle))
    groups = saved(rows.groupBy("simhash").agg(F.min("doc_id").alias("doc_id")))
    roots = connected_components(near_links(groups.where("doc_id IS NOT NULL"), most_bits))
    labels = groups.join(roots, F.col("doc_id") == F.col("node"), "left").select("simhash", F.coalesce("root", "doc_id").alias("component_id"))
    out = rows.join(labels, "simhash", "left")
    return out.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    A document without an id goes by a hash of its text instead.  Rows with the
    same id count as one document, of which one row stays.
    """
    _check_limit(most_bits)
    name = F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    named = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle, most_bits)
    first = saved(named.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_kept")).agg(F.count("*").alias("_rows")))
    out = docs.join(first.where("_rows = 1"), name == F.col("_kept"), "left_semi")
    repeated = first.where("_rows > 1")
    if repeated.isEmpty():
        return out
    rows = docs.join(repeated, name == F.col("_kept"), "left_semi").withColumn("_kept", name)
    return out.union(rows.dropDuplicates(["_kept"]).drop("_kept"))
