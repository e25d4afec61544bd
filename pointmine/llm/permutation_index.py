"""Nearest neighbours by inner product with a permutation index.

Every vector is described by the order in which it sees its nearest pivots.
Vectors that are near to each other see them in nearly the same order.  Vectors
are posted in the inverted files of their first pivots.  A query looks into the
files of its own first pivots, ranks the vectors there by the footrule distance
between their order and its own, and is compared with the nearest share of them.

Inner products prefer long vectors.  For pivots and orders only, a further
component brings all vectors to the same length, which turns the largest inner
product into the smallest angle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Index:
    """How the index is built and searched.

    pivots: as many times the square root of the number of vectors.
    posted: inverted files that hold a vector.
    probed: inverted files that a query looks into.
    ordered: pivots in an order; more of them tell near vectors apart better.
    compared: share of a file, nearest by footrule distance, that a query is compared with.
    least: vectors of a file that are compared in any case.
    part: vectors of an inverted file that one task holds; longer files are split.
    """

    pivots: float = 0.5
    posted: int = 3
    probed: int = 16
    ordered: int = 32
    compared: float = 0.5
    least: int = 200
    part: int = 20_000
    seed: int = 5


def usable_vectors(frame: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the vectors that are not null or zero and have only finite components."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    filled = F.exists(column, lambda x: x != 0)
    return frame.where(F.col("vec_id").isNotNull() & finite & filled).select("vec_id", F.col(column).cast("array<double>").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0, longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest])


def _orders(vectors: np.ndarray, pivots: np.ndarray, seen: int) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    near = vectors @ pivots.T
    seen = min(seen, len(pivots))
    some = np.argpartition(-near, seen - 1, axis=1)[:, :seen]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1).astype(np.int32)


def _footrule(order: np.ndarray, others: np.ndarray, pivots: int) -> np.ndarray:
    """Footrule distance of an order to each of the others; a pivot that an order lacks stands right behind its last."""
    length = len(order)
    place = np.full(pivots, length, np.int32)
    place[order] = np.arange(length)
    moved = np.abs(place[:, None] - np.arange(length)) - (length - place[:, None])
    return length * (length + 1) // 2 + moved[others, np.arange(length)].sum(axis=1)


def _nearest_orders(distances: np.ndarray, compared: int) -> np.ndarray:
    """Numbers of the smallest distances, with all that equal the last of them."""
    if compared >= len(distances):
        return np.arange(len(distances))
    return np.flatnonzero(distances <= np.partition(distances, compared - 1)[compared - 1])


def _top(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, rough: np.ndarray, slack: float, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of the vectors, equal scores by id; `rough` scores only rule out what is surely too far."""
    some = np.arange(len(ids))
    if len(ids) > k + 1:  # one more, as the query itself may be among them
        edge = np.partition(rough, len(ids) - k - 1)[len(ids) - k - 1]
        some = np.flatnonzero(rough >= edge - slack * np.sqrt(query @ query))
    some = some[ids[some] != own]
    scores = np.einsum("ij,j->i", vectors[some], query)
    top = np.lexsort((ids[some], -scores))[:k]
    return np.full(len(top), own), ids[some][top], scores[top]


def _slack(vectors: np.ndarray) -> float:
    """By how much a matrix product, which rounds differently from case to case, can be off for a query of length 1."""
    return 4 * np.finfo(float).eps * vectors.shape[1] * np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))


def _table(found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0)] * 3
    return pa.table([pa.array(x).cast(t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])


def _best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, cells: int = 4_000_000) -> pa.Table:
    """The k nearest of all vectors for each query; `cells` products are held at once."""
    out = []
    rows, slack = max(1, cells // max(1, len(ids))), _slack(vectors)
    for start in range(0, len(queries) if len(ids) else 0, rows):
        for query, own, rough in zip(queries[start:], query_ids[start:], queries[start : start + rows] @ vectors.T, strict=False):
            out.append(_top(query, own, vectors, ids, rough, slack, k))
    return _table(out)


_FOUND = "query_id bigint, vec_id bigint, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, query: str, k: int = 20, index: Index = Index()) -> DataFrame:
    """The k nearest other vectors of each query, by inner product.

    `vectors` has (vec_id, embedding); `query` is an SQL condition that picks the
    queries among them.  Vectors that are null or zero, or that hold a component
    that is null or not finite, take no part.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; equal scores rank by vec_id.  Queries that meet fewer than
    k vectors in the index are compared with all.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    count, longest = usable.agg(F.count("*"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = usable.orderBy(F.xxhash64(F.lit(index.seed), "vec_id"), "vec_id").limit(max(1, round(index.pivots * count**0.5)))
    pivots = spark.sparkContext.broadcast(_levelled(np.array([r["vector"] for r in sample.select("vector").collect()]), longest))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = _orders(_levelled(_matrix(batch.column("vector")), longest), pivots.value, max(index.posted, index.probed, index.ordered))
            yield batch.append_column("seen", pa.array(list(orders), pa.list_(pa.int32())))

    described = usable.withColumn("asks", F.coalesce(F.expr(query), F.lit(False))).mapInArrow(describe, "vec_id bigint, vector array<double>, asks boolean, seen array<int>")
    posted = described.select("*", F.explode(F.slice("seen", 1, index.posted)).alias("file"), F.lit(False).alias("probe"))
    sizes = posted.groupBy("file").count().collect()  # one row per pivot
    parts = F.broadcast(spark.createDataFrame([(f, 1 + n // index.part) for f, n in sizes], "file int, parts int"))
    posted = posted.join(parts, "file").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    asked = described.where("asks").select("*", F.explode(F.slice("seen", 1, index.probed)).alias("file"), F.lit(True).alias("probe"))
    asked = asked.join(parts, "file").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(rows: pa.Table) -> pa.Table:
        probe = rows.column("probe").to_numpy()
        (asking, query_ids, asked_orders), (held, ids, orders) = (
            (_matrix(t.column("vector").combine_chunks()), t.column("vec_id").to_numpy(), _matrix(t.column("seen").combine_chunks()))
            for t in (rows.filter(pa.array(probe)), rows.filter(pa.array(~probe)))
        )
        compared, slack, out = max(index.least, math.ceil(index.compared * len(ids))), _slack(held), []
        for query, own, order in zip(asking, query_ids, asked_orders, strict=True) if len(ids) else ():
            near = _nearest_orders(_footrule(order, orders, len(pivots.value)), compared)
            out.append(_top(query, own, held[near], ids[near], held[near] @ query, slack, k))
        return _table(out)

    found = posted.unionByName(asked).drop("parts").groupBy("file", "part").applyInArrow(search, _FOUND)
    ranked = _ranked(found, k).persist()
    enough = ranked.groupBy("query_id").count().where(F.col("count") >= min(k, count - 1))
    short = [r[0] for r in usable.where(query).select("vec_id").join(enough, F.col("vec_id") == F.col("query_id"), "left_anti").collect()]
    if not short or count == 1:
        return ranked
    return ranked.where(~F.col("query_id").isin(short)).unionByName(exact_nearest(vectors, F.col("vec_id").isin(short), k))


def exact_nearest(vectors: DataFrame, query, k: int = 20, block: int = 1000) -> DataFrame:
    """The same result by comparing every query with every vector, in blocks of queries."""
    usable = usable_vectors(vectors)
    asking = usable.where(query).select("vec_id", "vector").toPandas()
    out = None
    for start in range(0, len(asking), block):
        some = asking[start : start + block]
        sent = usable.sparkSession.sparkContext.broadcast((np.array(some["vector"].tolist()), some["vec_id"].to_numpy()))

        def compare(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            queries, query_ids = sent.value
            for batch in batches:
                ids = batch.column("vec_id").to_numpy()
                yield from _best(queries, _matrix(batch.column("vector")), query_ids, ids, k).to_batches()

        part = usable.mapInArrow(compare, _FOUND)
        out = part if out is None else out.union(part)
    return _ranked(out, k) if out is not None else usable.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
