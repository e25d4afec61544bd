"""Remove every byte that lies in a repeated string, wherever the other occurrences are.

Suffixes of a whole corpus cannot be sorted in one place, so the strings to
compare are first brought together.  Each window of the given length is
represented by the run of GRAM bytes in it with the smallest hash, its anchor;
equal windows have equal anchors.  Neighbouring windows with the same anchor form
a zone.  Zones whose anchor occurs only once are unique.  The others meet by
anchor, equal zones are merged, and an enhanced suffix array of the rest lists the
maximal repeats with all their occurrences.  It needs only suffixes at which
zones, aligned at their anchor, begin to agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pointmine.llm import chunks
from pointmine.llm.arrays import byte_codes, mix, runs, text_slices
from pointmine.llm.suffixes import repeated_parts, shared_starts

GRAM = 32
#: Zones whose suffixes are sorted at once; zones with the same anchor stay together.
SORTED_ZONES = 20_000


class ChunkZones:
    """The texts of a chunk as one array, and its zones for windows of a length."""

    def __init__(self, texts: pa.Table, length: int):
        parts, sizes, whole, first = [], [], [], 0
        for _, offsets, data in text_slices(texts.column("text")):
            parts.append([x + first * moves for x, moves in zip(_zones(offsets, data, length), (1, 1, 0, 0), strict=True)])
            sizes.append(np.diff(offsets))
            whole.append(data.tobytes())
            first += len(data)
        self.whole = b"".join(whole)
        self.data = np.frombuffer(self.whole, np.uint8)
        self.ends = np.cumsum(np.concatenate([*sizes, np.empty(0, np.int64)]))
        parts = parts or [_zones(np.zeros(1, np.int64), self.data, length)]
        self.starts, self.stops, self.anchors, self.hashes = (np.concatenate(x) for x in zip(*parts, strict=True))

    def zone(self, i: int) -> bytes:
        return self.whole[self.starts[i] : self.stops[i]]


def _zones(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each zone, where its anchor lies in it, and the hash of the anchor."""
    hashes = runs(byte_codes()[data], GRAM)
    # The smallest hash of each window, the leftmost of equal ones: a text's own positions do not matter.
    best = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < span:
        best = np.minimum(best[: max(0, len(best) - (span - width))], best[span - width :])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    starts = np.flatnonzero(left >= length)
    anchors = (best[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    opens = np.ones(len(starts), bool)
    opens[1:] = (np.diff(anchors) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(opens)
    last = np.append(first, len(starts))[1:] - 1
    anchors = anchors[first]
    # Smallest hashes are small numbers; as keys they must spread.
    return starts[first], starts[last] + length, anchors - starts[first], mix(hashes[anchors])


#: What is sent of a zone besides its bytes.
_ZONE = np.dtype([("hash", np.uint64), ("number", np.uint32), ("size", np.uint32), ("anchor", np.uint32), ("twice", np.uint32)])


def _pack_zones(chunk: int, buckets: int, own: ChunkZones, wanted: np.ndarray) -> pa.Table:
    """The different zones of a chunk by bucket, each with its bytes and whether it occurs twice here."""
    seen: dict[tuple[int, bytes], int] = {}
    twice = np.zeros(len(own.hashes), bool)
    for i, key in zip(wanted.tolist(), zip(own.hashes[wanted].tolist(), map(own.zone, wanted.tolist()), strict=True), strict=True):
        at = seen.setdefault(key, i)
        twice[at] |= at != i
    numbers = np.array(list(seen.values()), np.int64)
    packed = chunks.pack(chunk, buckets, own.hashes[numbers], numbers)
    blocks = []
    for block in packed.column("block").to_pylist():
        count = len(block) // 12
        zones = np.empty(count, _ZONE)
        zones["hash"] = np.frombuffer(block, np.uint64, count)
        zones["number"] = found = np.frombuffer(block, np.uint32, count, 8 * count)
        zones["size"] = own.stops[found] - own.starts[found]
        zones["anchor"], zones["twice"] = own.anchors[found], twice[found]
        blocks.append(zstandard.compress(np.uint32(count).tobytes() + zones.tobytes() + b"".join(map(own.zone, found.tolist())), 1))
    return packed.set_column(2, "block", pa.array(blocks, pa.binary()))


def _compare_zones(rows: pa.Table, length: int) -> pa.Table:
    """Answer each chunk with (zone number, start, end) of the repeated parts of its zones."""
    merged: dict[int, dict[bytes, list]] = {}  # anchor hash -> zone -> [place of the anchor, occurs twice, (chunk, number), ...]
    for chunk, block in zip(rows.column("chunk").to_pylist(), rows.column("block").to_pylist(), strict=True):
        block = zstandard.decompress(block)
        count = int(np.frombuffer(block, np.uint32, 1)[0])
        at = 4 + count * _ZONE.itemsize
        for hash_, number, size, anchor, twice in np.frombuffer(block, _ZONE, count, 4).tolist():
            zone = merged.setdefault(hash_, {}).setdefault(block[at : at + size], [anchor, False])
            zone[1] |= bool(twice) or len(zone) > 2
            zone.append((chunk, number))
            at += size
    found: dict[int, list[tuple[int, int, int]]] = {}

    def tell(zone: list, parts: list[tuple[int, int]]) -> None:
        for chunk, number in zone[2:]:
            found.setdefault(chunk, []).extend((number, start, end) for start, end in parts)

    texts: list[bytes] = []
    zones: list[list] = []
    groups: list[int] = []
    for group, own in enumerate([*merged.values(), None]):
        if own is None or len(texts) > SORTED_ZONES:
            starts = shared_starts(texts, [z[0] for z in zones], groups, length)
            for i, parts in repeated_parts(texts, starts, length).items():
                tell(zones[i], parts)
            texts, zones, groups = [], [], []
        for text, zone in (own or {}).items():
            if zone[1]:
                tell(zone, [(0, len(text))])  # all of it occurs again
            if len(own) > 1:
                texts.append(text)
                zones.append(zone)
                groups.append(group)
    order = sorted(found)
    blocks = [np.array(found[c], np.uint32).tobytes() for c in order]
    return pa.table([pa.array([0] * len(order), pa.int32()), pa.array(order, pa.int64()), pa.array(blocks, pa.binary())], names=["bucket", "chunk", "block"])


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes and matches lie within one document each.
    All occurrences go, the first included; overlapping ones count; strings are
    judged on the texts as they are, whatever else is removed.

    Returns one row per row of `docs` (doc_id, text; a null text is empty):
    doc_id, n_bytes, removed (start and end of each maximal run of removed
    bytes) and kept (the remaining bytes).
    """
    return _without_repeats(docs, length, "removed array<struct<first:int,end:int>>, kept binary", _whole, _WHOLE)


def repeated_bytes_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """Like `remove_repeated_bytes`, with n_removed, n_spans and kept_sha256 instead of spans and bytes."""
    return _without_repeats(docs, length, "n_removed bigint, n_spans bigint, kept_sha256 string", _counted, _COUNTED)


def _whole(spans: list[tuple[int, int]], kept: bytes) -> tuple:
    return [{"first": a, "end": b} for a, b in spans], kept


def _counted(spans: list[tuple[int, int]], kept: bytes) -> tuple:
    return sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()


_WHOLE = {"removed": pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])), "kept": pa.binary()}
_COUNTED = {"n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}


def _without_repeats(docs: DataFrame, length: int, columns: str, result, kinds: dict[str, pa.DataType]) -> DataFrame:
    if length < GRAM:
        raise ValueError(f"repeats need at least {GRAM} bytes")
    texts, buckets = chunks.with_chunks(docs)

    def send_anchors(chunk: int, rows: pa.Table) -> pa.Table:
        hashes = ChunkZones(rows, length).hashes
        first, _ = chunks.firsts(hashes)
        return chunks.pack(chunk, buckets, hashes[first], first)

    def send_zones(chunk: int, rows: pa.Table, shared: pa.Table) -> pa.Table:
        own = ChunkZones(rows, length)
        first, group = chunks.firsts(own.hashes)
        known = np.isin(first, chunks.told(shared)) | (np.bincount(group, minlength=len(first)) > 1)
        return _pack_zones(chunk, buckets, own, np.flatnonzero(known[group]))

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_zones(rows, length)

    def finish(_: int, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        own = ChunkZones(rows, length)
        parts = np.frombuffer(b"".join(repeats.column("block").to_pylist()), np.uint32).reshape(-1, 3).astype(np.int64)
        by_zone: dict[bytes, list[tuple[int, int]]] = {}
        for number, start, end in parts.tolist():
            by_zone.setdefault(own.zone(number), []).append((start, end))
        change = np.zeros(len(own.data) + 1, np.int64)
        wanted = np.flatnonzero(np.isin(own.hashes, own.hashes[np.unique(parts[:, 0])]))
        for i in wanted.tolist():
            for start, end in by_zone.get(own.zone(i), ()):
                change[own.starts[i] + start] += 1
                change[own.starts[i] + end] -= 1
        removed = np.cumsum(change)[:-1] > 0
        out, first = [], 0
        for end in own.ends.tolist():
            lost = removed[first:end]
            out.append((end - first, *result(list(chunks.spans(lost)), own.data[first:end][~lost].tobytes())))
            first = end
        values = list(zip(*out, strict=True)) or [()] * (1 + len(kinds))
        arrays = [pa.array(v, kind) for v, kind in zip(values, [pa.int64(), *kinds.values()], strict=True)]
        return pa.table([rows.column("doc_id"), *arrays], names=["doc_id", "n_bytes", *kinds])

    shared = chunks.per_bucket(chunks.per_chunk(texts, send_anchors, chunks.PACKED), chunks.repeated)
    zones = chunks.with_answers(texts, shared, send_zones, chunks.PACKED)
    repeats = zones.groupBy("bucket").applyInArrow(compare, chunks.PACKED)
    return chunks.with_answers(texts, repeats, finish, f"doc_id bigint, n_bytes bigint, {columns}")
