"""Dense regions: points joined by steps of at most d.

Points share a grid cell only if they are within d of each other, so cells are
joined instead of points.  Most pairs of cells are settled by the outlines of
their points.  Where outlines leave it open, single points are compared, and
only between cells that are not in one region anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmine.functions.geometry import FARTHEST_CELL, min_abs_gap, sq_dist
from pointmine.operators.components import components
from pointmine.operators.groups import attach_sized
from pointmine.operators.outliers import in_blocks, with_cells

#: Steps to the cells after a cell, in order, that may hold a point within d.
AFTER = [(a, b) for a in range(4) for b in range(-3, 4) if (a, b) > (0, 0)]


def _cells_of(points: DataFrame) -> DataFrame:
    """Points with their cell.  Cells at the very edge of the grid hold points that are far apart; there
    each coordinate has a cell of its own."""

    def own(index: str, value: str) -> Column:
        return F.when(F.abs(index) >= int(FARTHEST_CELL), F.shiftright(F.xxhash64(value), 2)).otherwise(F.col(index)).alias(index)

    located = with_cells(points)
    return located.select(*points.columns, own("i", "x"), own("j", "y"))


def _links(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of cells (run_key, a, b) that may touch; `sure` if all their points are within d."""
    group = [k for k in keys if k != "d"]

    def run(rows: pa.Table) -> pa.Table:
        column = {c: rows.column(c).to_numpy() for c in ("i", "j", "bi", "bj", "x0", "x1", "y0", "y1", "d")}
        i, j = column["i"] - column["i"].min(), column["j"] - column["j"].min()
        place = i * 100 + j
        order = np.argsort(place)
        own = (column["i"] >> 5 == column["bi"]) & (column["j"] >> 5 == column["bj"])
        first, second = [], []
        for a, b in AFTER:
            wanted = place + a * 100 + b
            at = order[np.minimum(np.searchsorted(place, wanted, sorter=order), len(order) - 1)]
            found = np.flatnonzero(own & (place[at] == wanted) & (j[at] - j == b))
            first.append(found)
            second.append(at[found])
        a, b = np.concatenate(first), np.concatenate(second)
        squares = {}
        for name, far in (("least", False), ("most", True)):
            total = 0.0
            for low, high in (("x0", "x1"), ("y0", "y1")):
                up, down = column[low][b] - column[high][a], column[high][b] - column[low][a]
                gap = np.maximum(np.abs(up), np.abs(down)) if far else np.maximum(0.0, np.maximum(up, -down))
                total = total + gap * gap
            squares[name] = total
        limit = column["d"][a] * column["d"][a]
        near = squares["least"] <= limit
        a, b, sure = a[near], b[near], (squares["most"] <= limit)[near]
        return pa.table([*(rows.column(k).take(a) for k in keys), rows.column("node").take(a), rows.column("node").take(b), pa.array(sure)], [*keys, "a", "b", "sure"])

    kinds = [f"{k} {cells.schema[k].dataType.simpleString()}" for k in keys]
    return in_blocks(cells, keys).groupBy(*group, "bi", "bj").applyInArrow(run, ", ".join([*kinds, "a bigint", "b bigint", "sure boolean"]))


def _touching(open_pairs: DataFrame, cells: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """Those pairs of regions (ra, rb) of which two points in the given cells (a, b) are within d."""
    pair = [*keys, "a", "b", "ra", "rb"]
    outline = cells.select(*keys, F.col("node").alias("other"), F.struct("x0", "x1", "y0", "y1").alias("box"))
    asked = open_pairs.select(*pair, F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")])))
    asked = asked.join(cells.select(*keys, "node", "i", "j"), [*keys, "node"]).join(outline, [*keys, "other"])
    rows = asked.join(points.select(*keys, "i", "j", "x", "y").distinct(), [*keys, "i", "j"])
    # Only points within d of the other cell's outline can be within d of its points.
    gaps = [min_abs_gap(F.col(c), F.col(c), F.col(f"box.{c}0"), F.col(f"box.{c}1")) for c in ("x", "y")]
    rows = rows.where(gaps[0] * gaps[0] + gaps[1] * gaps[1] <= F.col("d") * F.col("d")).select(*pair, (F.col("node") == F.col("a")).alias("first"), "x", "y").persist()
    second = rows.where("NOT first").select(*pair, F.col("x").alias("ox"), F.col("y").alias("oy"))
    near = sq_dist(F.col("x"), F.col("y"), F.col("ox"), F.col("oy")) <= F.col("d") * F.col("d")
    return rows.where("first").join(second, pair).where(near).select(*keys, F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()


def dense_regions(points: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Regions of points (keys, point_id, x, y), which have a positive radius d among their keys.

    Two points within d of each other share a region, over any number of steps.
    Returns the points with their region, the smallest point_id in it, and one
    row per region: keys, region, n_points, min_x, max_x, min_y, max_y.
    """
    keys = list(keys)
    located = _cells_of(points).persist()
    outline = [f(c).alias(f"{c}{i}") for c in ("x", "y") for i, f in enumerate((F.min, F.max))]
    cells = located.groupBy(*keys, "i", "j").agg(F.min("point_id").alias("node"), F.count("*").alias("n"), *outline).checkpoint()
    links = _links(cells, keys).persist()
    sure = components(links.where("sure"), keys).persist()

    def region(node: str, roots: DataFrame, name: str) -> tuple[DataFrame, list[str], str]:
        return roots.select(*keys, F.col("node").alias(node), F.col("root").alias(name)), [*keys, node], "left"

    open_pairs = links.where(~F.col("sure")).join(*region("a", sure, "ra")).join(*region("b", sure, "rb"))
    open_pairs = open_pairs.withColumns({"ra": F.coalesce("ra", "a"), "rb": F.coalesce("rb", "b")}).where("ra <> rb").drop("sure").persist()
    joined = components(_touching(open_pairs, cells, located, keys), keys)

    labelled = cells.join(*region("node", sure, "first")).withColumn("first", F.coalesce("first", "node"))
    labelled = labelled.join(*region("first", joined, "last")).withColumn("region", F.coalesce("last", "first")).drop("first", "last").persist()
    extent = [f(f"{c}{i}").alias(f"{name}_{c}") for c in ("x", "y") for i, (f, name) in enumerate(((F.min, "min"), (F.max, "max")))]
    regions = labelled.groupBy(*keys, "region").agg(F.sum("n").alias("n_points"), *extent)
    members = attach_sized(located, labelled.select(*keys, "i", "j", "n", "region"), [*keys, "i", "j"], labelled.count(), "n")
    return members.drop("i", "j"), regions
