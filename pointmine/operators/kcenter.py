"""k-center clustering by farthest-first traversal, and the coreset method.

farthest_first runs an independent traversal in every group of a frame (a
point set, a shard of a set, a run, ...).  A group starts at its smallest id;
each next center is the point whose squared distance to its nearest chosen
center is largest, ties to the smallest id; a group stops at its own k or when
that largest distance is 0.  The result depends only on the rows of the group.

Two executions give identical results:

* groups up to LOCAL_MAX_POINTS rows run a NumPy traversal in one
  applyInArrow pass (one pass over the data);
* larger groups run distributed rounds: each round is one aggregation
  (max_by per group, combined map side) over a persisted working set that
  holds every point's distance to its nearest center; the new centers, one
  row per group, are broadcast back to lower those distances.  Lineage is cut
  with a reliable checkpoint every CHECKPOINT_EVERY rounds.

The coreset method runs the traversal per (group, shard), then once more per
group over the union of shard results.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointmine.functions.geometry import sq_dist
from pointmine.operators.groups import attach
from pointmine.session import checkpoint_dir

# Python workers need not have this package installed: the traversal kernel
# travels with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCAL_MAX_POINTS = 2_000_000
CHECKPOINT_EVERY = 8


def _traverse(xs: np.ndarray, ys: np.ndarray, k: int) -> list[int]:
    """Indices of the picked rows; rows must be sorted by id so that argmax,
    which returns the first maximum, breaks ties to the smallest id."""
    if len(xs) == 0 or k < 1:
        return []
    picked = [0]
    dx = xs - xs[0]
    dy = ys - ys[0]
    nearest = dx * dx + dy * dy
    while len(picked) < k:
        j = int(np.argmax(nearest))
        if not nearest[j] > 0.0:
            break
        picked.append(j)
        dx = xs - xs[j]
        dy = ys - ys[j]
        np.minimum(nearest, dx * dx + dy * dy, out=nearest)
    return picked


def _payload(ids: list[str]) -> list[str]:
    """The id columns followed by x and y unless they are ids already."""
    return ids + [c for c in ("x", "y") if c not in ids]


def _local_kernel(keys: list[str], ids: list[str]):
    def run(rows: pa.Table) -> pa.Table:
        # Only the coordinates are put in order; other columns are read at the picked rows.
        order = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in ids]).to_numpy()
        x, y = (rows.column(c).to_numpy()[order] for c in ("x", "y"))
        picked = _traverse(x, y, rows.column("_k")[0].as_py())
        out = rows.select([*keys, *_payload(ids)]).take(pa.array(order[picked]))
        return out.add_column(len(keys), "rank", pa.array(np.arange(1, len(picked) + 1, dtype=np.int32)))

    return run


def _schema(frame: DataFrame, keys: list[str], ids: list[str]) -> T.StructType:
    by_name = {f.name: f for f in frame.schema.fields}
    fields = [by_name[c] for c in keys]
    fields.append(T.StructField("rank", T.IntegerType(), False))
    fields += [by_name[c] for c in _payload(ids)]
    return T.StructType(fields)


def _distributed(pts: DataFrame, keys: list[str], ids: list[str], schema: T.StructType) -> DataFrame:
    spark = pts.sparkSession
    checkpoint_dir(spark)
    payload = _payload(ids)
    first = pts.groupBy(*keys).agg(F.min(F.struct(*payload, "_k")).alias("c")).select(*keys, "c.*")
    picks = first.collect()
    rows = [tuple(r[c] for c in keys) + (1,) + tuple(r[c] for c in payload) for r in picks]
    picked = {tuple(r[c] for c in keys): 1 for r in picks}
    active = [r for r in picks if int(r["_k"]) > 1]
    work = pts.withColumn("nearest", F.lit(float("inf")))
    centers_schema = T.StructType([schema[c] for c in keys] + [T.StructField("cx", T.DoubleType()), T.StructField("cy", T.DoubleType())])
    current = [tuple(r[c] for c in keys) + (r["x"], r["y"]) for r in active]
    round_no = 0
    persisted = None
    while current:
        round_no += 1
        centers = spark.createDataFrame(current, centers_schema)
        work = attach(work, centers, keys, len(current)).withColumn(
            "nearest", F.least("nearest", sq_dist(F.col("cx"), F.col("cy"), F.col("x"), F.col("y")))
        ).drop("cx", "cy")
        if round_no % CHECKPOINT_EVERY == 0:
            work = work.checkpoint(eager=True)
        else:
            work = work.persist()
        best = (
            work.groupBy(*keys)
            .agg(
                F.max_by(F.struct(*payload, "_k"), F.struct(F.col("nearest"), *[-F.col(c) for c in ids])).alias("c"),
                F.max("nearest").alias("far"),
            )
            .where(F.col("far") > 0)
            .select(*keys, "c.*")
            .collect()
        )
        if persisted is not None:
            persisted.unpersist()
        persisted = work
        current = []
        for r in best:
            g = tuple(r[c] for c in keys)
            rank = picked[g] + 1
            picked[g] = rank
            rows.append(g + (rank,) + tuple(r[c] for c in payload))
            if rank < int(r["_k"]):
                current.append(g + (r["x"], r["y"]))
    if persisted is not None:
        persisted.unpersist()
    return spark.createDataFrame(rows, schema)


def farthest_first(
    pts: DataFrame,
    keys: Sequence[str],
    k,
    ids: Sequence[str] = ("point_id",),
) -> DataFrame:
    """keys + rank, ids, x, y: the centers of every group in pick order.

    k is an int or a column name holding each group's number of centers."""
    keys, ids = list(keys), list(ids)
    k_col = F.lit(int(k)) if isinstance(k, int) else F.col(k)
    pts = pts.select(*keys, *_payload(ids), k_col.cast("long").alias("_k")).where(F.col("_k") >= 1)
    schema = _schema(pts, keys, ids)
    # One job sizes every group; groups above the bound take the
    # distributed path, so no Python worker ever holds more than the bound.
    sizes = pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).persist()
    stats = sizes.agg(F.count(F.lit(1)).alias("groups"), F.max("_n").alias("largest")).first()
    if (stats["largest"] or 0) <= LOCAL_MAX_POINTS:
        local = pts
        result = None
    else:
        tagged = attach(pts, sizes, keys, int(stats["groups"]))
        local = tagged.where(F.col("_n") <= LOCAL_MAX_POINTS).drop("_n")
        result = _distributed(tagged.where(F.col("_n") > LOCAL_MAX_POINTS).drop("_n"), keys, ids, schema)
    small = local.groupBy(*keys).applyInArrow(_local_kernel(keys, ids), schema)
    sizes.unpersist()
    return small if result is None else small.unionByName(result)


def farthest_first_distributed(pts: DataFrame, keys: Sequence[str], k, ids: Sequence[str] = ("point_id",)) -> DataFrame:
    """The round-based traversal for every group regardless of size."""
    keys, ids = list(keys), list(ids)
    k_col = F.lit(int(k)) if isinstance(k, int) else F.col(k)
    pts = pts.select(*keys, *_payload(ids), k_col.cast("long").alias("_k")).where(F.col("_k") >= 1)
    return _distributed(pts, keys, ids, _schema(pts, keys, ids))


def kcenter_coreset(pts: DataFrame, keys: Sequence[str], k, ids: Sequence[str] = ("point_id",)) -> DataFrame:
    """Round one of the coreset method: a traversal per (group, shard); pts
    must carry a shard column."""
    return farthest_first(pts, [*keys, "shard"], k, ids)


def kcenter_centers(coreset: DataFrame, keys: Sequence[str], k, ids: Sequence[str] = ("point_id",)) -> DataFrame:
    """Round two: the traversal over the union of a group's shard results."""
    return farthest_first(coreset.drop("rank", "shard"), keys, k, ids)


def nearest_center(pts: DataFrame, centers: DataFrame, keys: Sequence[str], n_center_rows: int) -> DataFrame:
    """Adds center_rank and d2 (smallest squared distance; ties to the lower
    rank) to every point.  Each group's centers travel as one array value, so
    the per-point work is a single codegen'd expression."""
    keys = list(keys)
    arrays = centers.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), F.col("x").alias("cx"), F.col("y").alias("cy")))).alias("_cs")
    )
    joined = attach(pts, arrays, keys, n_center_rows)
    best = F.array_min(
        F.transform(
            "_cs",
            lambda c: F.struct(sq_dist(c["cx"], c["cy"], F.col("x"), F.col("y")).alias("d2"), c["rank"].alias("rank")),
        )
    )
    return joined.withColumn("_b", best).select(
        *[c for c in pts.columns], F.col("_b.rank").alias("center_rank"), F.col("_b.d2").alias("d2")
    )


def radius(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys + radius: square root of the largest nearest-center squared distance."""
    return assigned.groupBy(*keys).agg(F.sqrt(F.max("d2")).alias("radius"))
