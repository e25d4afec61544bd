"""Finding equal hashes across a corpus whose texts are worked on in chunks.

A chunk is a range of document ids, small enough for one task.  Its texts are
read several times: to send hashes out, and again when the answer is back.
Between the chunks travel packed arrays, one per chunk and bucket of hashes.  A
chunk sends each hash once, however often it holds it, so a passage that fills
the corpus costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.arrays import U64

#: Documents of a chunk, on average, and of a bucket.
CHUNK = 1000
BUCKET = 2500
#: Quantiles of the ids that are found exactly; ids are spread evenly between them.
QUANTILES = 256

PACKED = "bucket int, chunk bigint, block binary"
_PACKED = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("block", pa.binary())])


def with_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Rows (chunk, doc_id, text) and a number of buckets that suits them.

    Chunks rise with doc_id; a null id comes first.  A null text is empty.
    """
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    count = docs.count()
    steps = min(QUANTILES, max(1, count // CHUNK))
    bounds = docs.where("doc_id IS NOT NULL").approxQuantile("doc_id", [i / steps for i in range(steps + 1)], 0.1 / steps) if count else []
    bounds = sorted({int(b) for b in bounds}) or [0]
    parts = max(1, round(count / steps / CHUNK))
    edges = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    step = F.size(F.filter(edges, lambda b: b <= place))  # 0: below all bounds
    low, high = F.get(edges, step - 1).cast("double"), F.get(edges, step).cast("double")
    part = F.when((step > 0) & (step < len(bounds)), F.floor((place - low) / (high - low) * parts)).otherwise(0)
    chunk = step.cast("bigint") * (parts + 1) + F.least(part, F.lit(parts))
    return docs.select(chunk.alias("chunk"), "doc_id", F.coalesce("text", F.lit("")).alias("text")), max(16, count // BUCKET)


def ordered_texts(rows: pa.Table) -> pa.Table:
    """The rows of a chunk by doc_id (null first), then text."""
    rows = rows.append_column("known", pc.is_valid(rows.column("doc_id")))
    return rows.sort_by([(c, "ascending") for c in ("known", "doc_id", "text")]).drop(["known"])


def firsts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first entry with each hash, and for every entry the number of its hash among them."""
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    return first, group


def pack(chunk: int, buckets: int, hashes: np.ndarray, places: np.ndarray) -> pa.Table:
    """Rows (bucket, chunk, block) with each hash and its place in the chunk."""
    bucket = ((hashes >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    ends = np.append(cuts, len(order))[1:]
    blocks = [hashes[order[a:b]].tobytes() + places[order[a:b]].astype(np.uint32).tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
    return pa.table([pa.array(bucket[order[cuts]]), pa.array(np.full(len(cuts), chunk, np.int64)), pa.array(blocks, pa.binary())], schema=_PACKED)


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, chunks and places of all blocks of a bucket, by chunk."""
    rows = rows.sort_by("chunk")
    blocks = rows.column("block").to_pylist()
    sizes = [len(b) // 12 for b in blocks]
    hashes = np.concatenate([np.frombuffer(b, np.uint64, n) for b, n in zip(blocks, sizes, strict=True)])
    places = np.concatenate([np.frombuffer(b, np.uint32, n, 8 * n) for b, n in zip(blocks, sizes, strict=True)])
    return hashes, np.repeat(rows.column("chunk").to_numpy(), sizes), places


def answers(chunks: np.ndarray, places: np.ndarray) -> pa.Table:
    """Rows (bucket, chunk, block) that tell each chunk the given places; chunks must be in order."""
    cuts = np.flatnonzero(np.diff(chunks, prepend=chunks[:1] - 1))
    ends = np.append(cuts, len(chunks))[1:]
    blocks = [places[a:b].tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
    return pa.table([pa.array(np.zeros(len(cuts), np.int32)), pa.array(chunks[cuts]), pa.array(blocks, pa.binary())], schema=_PACKED)


def told(rows: pa.Table) -> np.ndarray:
    """All places in the answers to one chunk."""
    return np.frombuffer(b"".join(rows.column("block").to_pylist()), np.uint32).astype(np.int64)


def repeated(hashes: np.ndarray, chunks: np.ndarray, places: np.ndarray) -> pa.Table:
    """Tell the chunks which of their hashes occur in another chunk too."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return answers(chunks[found], places[found])


def later(hashes: np.ndarray, chunks: np.ndarray, places: np.ndarray) -> pa.Table:
    """Tell the chunks which of their hashes occur in an earlier chunk."""
    order = np.argsort(hashes, kind="stable")  # equal hashes stay by chunk
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return answers(chunks[found], places[found])


def per_chunk(texts: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply `work` to the ordered texts of each chunk."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return work(key[0].as_py(), ordered_texts(rows))

    return texts.groupBy("chunk").applyInArrow(run, schema)


def per_bucket(packed: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table]) -> DataFrame:
    """Compare the hashes of each bucket and answer the chunks."""

    def run(rows: pa.Table) -> pa.Table:
        return answer(*unpack(rows))

    return packed.groupBy("bucket").applyInArrow(run, PACKED)


def with_answers(texts: DataFrame, packed: DataFrame, work: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply `work` to the ordered texts of each chunk and to the answers it got."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table, own: pa.Table) -> pa.Table:
        return work(key[0].as_py(), ordered_texts(rows), own)

    return texts.groupBy("chunk").cogroup(packed.groupBy("chunk")).applyInArrow(run, schema)


def spans(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Maximal runs of true flags as (start, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
