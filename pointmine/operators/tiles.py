"""Weighted neighbour counts within a radius, tile by tile.

Points are cut into tiles of about equal numbers along a Hilbert curve, so a
tile is small where points are dense.  Each tile receives the points of other
tiles that may be neighbours of its own.  Points within the radius of a whole
tile are sent as one sum, so a dense area costs little more than its edges.

Where only small counts matter, most points exceed the limit within their own
tile.  The few others ask the tiles around them, and no other point travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.operators.nearest import gap
from pointmine.session import checkpoint_dir

#: Steps of the curve within one radius; points beyond 2**19 radii share its ends.
STEPS = 4096.0
#: Smaller tables are cut into this many tiles, unless they would hold fewer rows than these.
LEAST_TILES, LEAST_ROWS = 64, 5_000
#: Points of a group.
GROUP = 64
#: Groups of points compared at once, so that their distances stay in the processor's cache.
COMPARED = 64

SENT = "tile int, own boolean, grp bigint, x double, y double, w bigint"
COUNTED = "grp bigint, x double, y double, w bigint, neighbors bigint"
ASKING = f"{COUNTED}, most bigint, ask int"


def hilbert(x: np.ndarray, y: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    """Places of points on a Hilbert curve, in steps of a small part of the radius."""
    with np.errstate(over="ignore"):
        a, b = (np.clip(np.floor(v / radius * STEPS) + 2.0**31, 0, 2.0**32 - 1).astype(np.uint64) for v in (x, y))
    place, one = np.zeros(len(x), np.uint64), np.uint64(1)
    for bit in range(31, -1, -1):
        right, up = a >> np.uint64(bit) & one, b >> np.uint64(bit) & one
        place = place << np.uint64(2) | (right * np.uint64(3) ^ up)
        turned = np.uint64(0) - (right & ~up)
        a, b = a ^ turned, b ^ turned
        swapped = (a ^ b) & (up - one)
        a, b = a ^ swapped, b ^ swapped
    return (place ^ np.uint64(2**63)).view(np.int64)


def outlines(x: np.ndarray, y: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Smallest and largest x, smallest and largest y of the runs that start at `first`."""
    return np.array([f.reduceat(v, first) for v in (x, y) for f in (np.minimum, np.maximum)])


def reach(x0, x1, y0, y1, box) -> np.ndarray:
    """Largest squared distance between points of two boxes, as rounded for any pair in them."""
    dx = np.maximum(np.abs(box[1] - x0), np.abs(box[0] - x1))
    dy = np.maximum(np.abs(box[3] - y0), np.abs(box[2] - y1))
    return dx * dx + dy * dy


def count_within(queries: tuple, targets: tuple, radius: float, known: int = 0, most: int | None = None) -> np.ndarray:
    """Weight of the targets within the radius of each query, and `known` more.

    `queries` are x, y and `targets` x, y, weight.  A query with more than `most`
    may get any number above it.
    """
    square = radius * radius
    order = np.argsort(hilbert(*targets[:2], radius), kind="stable")
    tx, ty, tw = (v[order] for v in targets)
    first = np.arange(0, len(tx), GROUP)
    boxes, weights = outlines(tx, ty, first), np.add.reduceat(tw, first)
    # Rows of GROUP targets; what fills the last row is near nobody.
    spare = len(first) * GROUP - len(tx)
    tx, ty = (np.append(v, np.full(spare, np.inf)).reshape(-1, GROUP) for v in (tx, ty))
    more = np.append(tw, np.ones(spare, np.int64)).reshape(-1, GROUP) - 1
    repeated = more.any(axis=1)
    order = np.argsort(hilbert(*queries, radius), kind="stable")
    counts = np.empty(len(order), np.int64)
    spaces = [np.empty(COMPARED * GROUP * GROUP, kind) for kind in (float, float, bool)]
    for start in range(0, len(order), GROUP):
        own = order[start : start + GROUP]
        x, y = queries[0][own, None], queries[1][own, None]
        box = x.min(), x.max(), y.min(), y.max()
        inside = reach(*box, boxes) <= square
        total = np.full(len(own), known + weights[inside].sum())
        distance = gap(*box, boxes)
        partial = np.flatnonzero((distance <= square) & ~inside)
        at, step = 0, COMPARED
        if most is not None:  # the nearest are likely to be enough
            partial, step = partial[np.argsort(distance[partial], kind="stable")], 4
        while at < len(partial):
            if most is not None and total.min() > most:
                break
            some = partial[at : at + step]
            at, step = at + step, min(2 * step, COMPARED)
            size = len(own), len(some) * GROUP
            dx, dy, near = (space[: size[0] * size[1]].reshape(size) for space in spaces)
            np.subtract(tx[some].ravel(), x, out=dx)
            np.subtract(ty[some].ravel(), y, out=dy)
            np.multiply(dx, dx, out=dx)
            np.multiply(dy, dy, out=dy)
            np.less_equal(np.add(dx, dy, out=dx), square, out=near)
            total += [np.count_nonzero(row) for row in near]
            if repeated[some].any():
                extra = more[some].ravel()
                heavy = np.flatnonzero(extra)
                total += near[:, heavy] @ extra[heavy]
        counts[own] = total
    return counts


def _runs(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group with its rows; rows of a group follow each other."""
    cuts = [*np.flatnonzero(np.diff(groups)) + 1, len(groups)]
    start = 0
    for end in cuts:
        if end > start:
            yield int(groups[start]), slice(start, end)
        start = end


def _columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy() for name in names]


def _batch(tile, own: bool, group: int, x: np.ndarray, y: np.ndarray, w: np.ndarray) -> pa.RecordBatch:
    tile = np.broadcast_to(np.asarray(tile, np.int32), len(x))
    columns = [pa.array(tile), pa.array(np.full(len(x), own)), pa.array(np.full(len(x), group, np.int64)), *map(pa.array, (x, y, w))]
    return pa.RecordBatch.from_arrays(columns, ["tile", "own", "grp", "x", "y", "w"])


class _Outlines:
    """Boxes of the tiles of each group: several for a tile, and one around them all."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("grp", "ascending"), ("tile", "ascending")])
        self.groups, self.tiles = _columns(rows, "grp", "tile")
        self.boxes = np.array(_columns(rows, "x0", "x1", "y0", "y1")).reshape(4, len(rows))
        self.weights = rows.column("w").to_numpy()

    def near(self, group: int, x: np.ndarray, y: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tiles of a group that some of the points may reach, with their boxes and the weights in these."""
        own = slice(*np.searchsorted(self.groups, [group, group + 1]))
        tiles, boxes = self.tiles[own], self.boxes[:, own]
        close = np.isin(tiles, tiles[gap(x.min(), x.max(), y.min(), y.max(), boxes) <= square])
        return tiles[close], boxes[:, close], self.weights[own][close]


def neighbor_sums(coords: DataFrame, problems: dict[int, tuple[float, int | None]], tile_rows: int, most_tiles: int) -> DataFrame:
    """Adds neighbors to weighted coordinates (grp, x, y, w).

    `problems` has the radius of each group, and the limit up to which counts
    matter; points beyond it are left out.
    """
    spark = coords.sparkSession
    checkpoint_dir(spark)
    radii = spark.sparkContext.broadcast(problems)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, x, y = _columns(batch, "grp", "x", "y")
            known, at = np.unique(groups, return_inverse=True)
            radius = np.array([radii.value[g][0] for g in known.tolist()])[at]
            yield batch.append_column("place", pa.array(hilbert(x, y, radius)))

    count = coords.count()
    tiles = max(1, min(most_tiles, max(-(-count // tile_rows), min(LEAST_TILES, count // LEAST_ROWS))))
    order = ["grp", "place", "x", "y"]
    placed = coords.select("grp", "x", "y", "w").mapInArrow(place, "grp bigint, x double, y double, w bigint, place bigint")
    placed = placed.repartitionByRange(tiles, *order).sortWithinPartitions(*order)
    placed = placed.select("grp", "x", "y", "w", F.spark_partition_id().alias("tile")).checkpoint()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, x, y, w, tile = _columns(batch, "grp", "x", "y", "w", "tile")
            if len(x):
                first = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
                columns = [groups[first], tile[first], *outlines(x, y, first), np.add.reduceat(w, first)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["grp", "tile", "x0", "x1", "y0", "y1", "w"])

    boxes = placed.mapInArrow(outline, "grp bigint, tile int, x0 double, x1 double, y0 double, y1 double, w bigint")
    known = spark.sparkContext.broadcast(_Outlines(boxes.toArrow()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every point to its own tile and to others it may matter to."""
        for batch in batches:
            groups, xs, ys, ws, tile = _columns(batch, "grp", "x", "y", "w", "tile")
            for group, rows in _runs(groups):
                x, y, w = xs[rows], ys[rows], ws[rows]
                yield _batch(tile[0], True, group, x, y, w)
                square = radii.value[group][0] ** 2
                tiles, around, _ = known.value.near(group, x, y, square)
                first = np.arange(0, len(x), GROUP)
                own = outlines(x, y, first)[:, :, None]
                weights = np.add.reduceat(w, first)
                for other, boxes in _runs(tiles):
                    if other == tile[0]:
                        continue
                    box = around[:, boxes]
                    whole = box[0].min(), box[1].max(), box[2].min(), box[3].max()
                    inside = reach(*own[:, :, 0], whole) <= square
                    if inside.any():
                        yield _batch(other, False, group, np.array([np.nan]), np.array([np.nan]), weights[inside].sum(keepdims=True))
                    some = (gap(*own, box) <= square).any(axis=1) & ~inside
                    if some.any():
                        sent = np.repeat(some, GROUP)[: len(x)]
                        yield _batch(other, False, group, x[sent], y[sent], w[sent])

    def count_tile(rows: pa.Table) -> pa.Table:
        """Neighbours of a tile's own points; a sum for all of them comes without a place."""
        rows = rows.sort_by("grp")
        groups, own, x, y, w = _columns(rows, "grp", "own", "x", "y", "w")
        found = [[np.empty(0, t) for t in (np.int64, float, float, np.int64, np.int64)]]
        for group, part in _runs(groups):
            mine, px, py, pw = own[part], x[part], y[part], w[part]
            if not mine.any():
                continue
            radius, most = radii.value[group]
            placed = ~np.isnan(px)
            counts = count_within((px[mine], py[mine]), (px[placed], py[placed], pw[placed]), radius, pw[~placed].sum(), most)
            kept = slice(None) if most is None else counts <= most
            px, py, pw, counts = px[mine][kept], py[mine][kept], pw[mine][kept], counts[kept]
            found.append([np.full(len(px), group), px, py, pw, counts])
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["grp", "x", "y", "w", "neighbors"])

    if all(most is not None for _, most in problems.values()):
        return _few_neighbors(placed, radii, known)
    return placed.mapInArrow(send, SENT).groupBy("tile").applyInArrow(count_tile, COUNTED)


def _around(known: _Outlines, group: int, tile: int, x: np.ndarray, y: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight of the other tiles that lie wholly within reach of each point, and pairs (point, tile) still to compare."""
    tiles, boxes, weights = known.near(group, x, y, square)
    other = tiles != tile
    tiles, boxes, weights = tiles[other], boxes[:, None, other], weights[other]
    if not len(tiles):
        return np.zeros(len(x), np.int64), np.empty(0, np.int64), tiles
    first = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1))
    point = x[:, None], x[:, None], y[:, None], y[:, None]
    inside = np.logical_and.reduceat(reach(*point, boxes) <= square, first, axis=1)
    query, asked = np.nonzero(np.logical_or.reduceat(gap(*point, boxes) <= square, first, axis=1) & ~inside)
    return inside @ np.add.reduceat(weights, first), query, tiles[first][asked]


def _few_neighbors(placed: DataFrame, radii: Broadcast, known: Broadcast) -> DataFrame:
    """Points with at most as many neighbours as the limit of their group."""

    def rows(group: int, x, y, w, counts, ask) -> pa.RecordBatch:
        full = [np.full(len(x), v, np.int64) for v in (group, radii.value[group][1])]
        columns = [full[0], x, y, w, counts, full[1], ask.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["grp", "x", "y", "w", "neighbors", "most", "ask"])

    def count_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Points within the limit in their own tile (ask: -1), and once more for each tile that they ask."""
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        groups, xs, ys, ws, tile = _columns(pa.Table.from_batches(held), "grp", "x", "y", "w", "tile")
        for group, part in _runs(groups):
            x, y, w = xs[part], ys[part], ws[part]
            radius, most = radii.value[group]
            counts = count_within((x, y), (x, y, w), radius, 0, most)
            few = np.flatnonzero(counts <= most)
            for start in range(0, len(few), GROUP):
                own = few[start : start + GROUP]
                more, query, asked = _around(known.value, group, tile[0], x[own], y[own], radius * radius)
                total = counts[own] + more
                kept, still = total <= most, (total <= most)[query]
                yield rows(group, x[own][kept], y[own][kept], w[own][kept], total[kept], np.full(kept.sum(), -1))
                own = own[query[still]]
                yield rows(group, x[own], y[own], w[own], np.zeros(len(own), np.int64), asked[still])

    def answer(asking: pa.Table, tile: pa.Table) -> pa.Table:
        """Neighbours that the points have in a tile they ask."""
        found = []
        for group in np.unique(asking.column("grp").to_numpy()).tolist():
            own, others = (t.filter(pc.equal(t.column("grp"), group)) for t in (asking, tile))
            x, y, w = _columns(own, "x", "y", "w")
            radius, most = radii.value[group]
            found.append(rows(group, x, y, w, count_within((x, y), tuple(_columns(others, "x", "y", "w")), radius, 0, most), np.full(len(x), -1)))
        return pa.Table.from_batches(found)

    found = placed.mapInArrow(count_own, ASKING).persist()
    asking = found.where("ask >= 0")
    asked = placed.join(F.broadcast(asking.select(F.col("ask").alias("tile")).distinct()), "tile", "left_semi")
    answers = asking.groupBy("ask").cogroup(asked.groupBy("tile")).applyInArrow(answer, ASKING)
    totals = found.where("ask < 0").union(answers).groupBy("grp", "x", "y", "w", "most").agg(F.sum("neighbors").alias("neighbors"))
    return totals.where("neighbors <= most").select("grp", "x", "y", "w", "neighbors")
