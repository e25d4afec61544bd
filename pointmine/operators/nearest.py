"""Distance to the m-th nearest point, without a radius to start from.

Points are cut into tiles of about equal numbers along a curve through the
plane, so tiles are small where points are dense.  Each tile finds the nearest
points among its own; the m-th of them bounds how far others can matter.  A
point then asks the nearest other tile inside its bound, which shrinks the
bound, and at last all tiles that still reach into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointmine.session import checkpoint_dir

#: Points of a tile; more if there would be over MOST_TILES, as the outlines of tiles are broadcast.
TILE_ROWS = 20_000
MOST_TILES = 100_000
#: Points compared at once, all near each other.
GROUP = 64
#: Questions to one tile that meet in one task.
ASKED_ROWS = 50_000


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Places on a Z-order curve, from the leading 31 bits of each coordinate."""
    out = np.zeros(len(x), np.uint64)
    for shift, values in enumerate((x, y)):
        bits = (values + 0.0).view(np.int64)  # turns -0.0 into 0.0
        ordered = np.where(bits < 0, ~bits, bits | np.int64(-(2**63))).view(np.uint64)
        spread = ordered >> np.uint64(33)
        for step, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            spread = (spread | spread << np.uint64(step)) & np.uint64(mask)
        out |= spread << np.uint64(shift)
    return out.view(np.int64)


def _outlines(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Smallest and largest x and y of each GROUP of points."""
    first = np.arange(0, len(x), GROUP)
    return tuple(f.reduceat(v, first) for v in (x, y) for f in (np.minimum, np.maximum))


def gap(x0, x1, y0, y1, box) -> np.ndarray:
    """Squared distance between boxes; rounding never makes it larger than that of two points in them."""
    dx = np.maximum(0.0, np.maximum(box[0] - x1, x0 - box[1]))
    dy = np.maximum(0.0, np.maximum(box[2] - y1, y0 - box[3]))
    return dx * dx + dy * dy


def reached(near: np.ndarray, weight: np.ndarray, needed: int) -> np.ndarray:
    """Per row of sorted squared distances, the first within which the weights add up to `needed` (infinite: none)."""
    enough = np.cumsum(weight, axis=1) >= needed
    return np.where(enough.any(axis=1), near[np.arange(len(near)), enough.argmax(axis=1)], np.inf)


def nearest(queries: tuple, bound: np.ndarray, targets: tuple, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and weights of the `needed` nearest targets of each query, as far as its bound matters.

    `queries` are x, y and `targets` x, y, weight, both along the curve.
    """
    qx, qy = queries
    tx, ty, tw = targets
    near, weight = np.full((len(qx), needed), np.inf), np.zeros((len(qx), needed), np.int64)
    boxes = _outlines(tx, ty)
    for first in range(0, len(qx), GROUP):
        own = slice(first, first + GROUP)
        x, y = qx[own, None], qy[own, None]
        best, best_weight, limit = near[own], weight[own], bound[own]
        distance = gap(x.min(), x.max(), y.min(), y.max(), boxes)
        order, done, step = np.argsort(distance, kind="stable"), 0, 2
        while done < len(order) and distance[order[done]] <= limit.max():
            some = order[done : done + step]
            at = (some[:, None] * GROUP + np.arange(GROUP)).ravel()
            at = at[at < len(tx)]
            dx, dy = tx[at] - x, ty[at] - y
            both = np.concatenate([best, dx * dx + dy * dy], axis=1)
            weights = np.concatenate([best_weight, np.broadcast_to(tw[at], dx.shape)], axis=1)
            kept = np.argpartition(both, needed - 1, axis=1)[:, :needed]
            kept = np.take_along_axis(kept, np.argsort(np.take_along_axis(both, kept, 1), axis=1, kind="stable"), 1)
            best, best_weight = np.take_along_axis(both, kept, 1), np.take_along_axis(weights, kept, 1)
            limit = np.minimum(limit, reached(best, best_weight, needed))
            done, step = done + step, 2 * step
        near[own], weight[own] = best, best_weight
    return near, weight


def _tiles(coords: DataFrame, key: str) -> DataFrame:
    """Weighted coordinates with their tile; every partition is a tile, in order of the key and the curve."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("place", pa.array(_curve(batch.column("x").to_numpy(), batch.column("y").to_numpy())))

    placed = coords.select(key, "x", "y", "w").mapInArrow(place, f"{key} bigint, x double, y double, w bigint, place bigint")
    count = coords.count()
    order = [key, "place", "x", "y"]
    tiles = min(MOST_TILES, max(1, -(-count // TILE_ROWS)))
    checkpoint_dir(coords.sparkSession)
    return placed.repartitionByRange(tiles, *order).sortWithinPartitions(*order).withColumn("tile", F.spark_partition_id()).drop("place").checkpoint()


class _Map:
    """Outlines of the tiles of all groups that have several; at most two per tile."""

    def __init__(self, tiles: DataFrame, key: str):
        several = tiles.groupBy(key).agg(F.min("tile").alias("a"), F.max("tile").alias("b")).where("a < b").select(key)
        box = [f(c).alias(f"{c}{i}") for c in ("x", "y") for i, f in enumerate((F.min, F.max))]
        rows = tiles.join(several, key, "left_semi").groupBy(key, "tile").agg(*box).toArrow().sort_by([(key, "ascending"), ("tile", "ascending")])
        self.keys, self.tiles = rows.column(key).to_numpy(), rows.column("tile").to_numpy()
        self.boxes = np.array([rows.column(c).to_numpy() for c in ("x0", "x1", "y0", "y1")]).reshape(4, len(rows))

    def others(self, group: int, seen: list[int]) -> np.ndarray:
        """Places of the group's tiles that were not seen yet."""
        own = np.arange(*np.searchsorted(self.keys, [group, group + 1]))
        return own[~np.isin(self.tiles[own], seen)]


def _next_tiles(known: _Map, group: int, seen: list[int], x: np.ndarray, y: np.ndarray, bound: np.ndarray, only_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, tile) of tiles that reach inside the queries' bounds; for each query all, or the nearest."""
    others = known.others(group, seen)
    queries, tiles = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(others):
        boxes = known.boxes[:, others]
        for first in range(0, len(x), GROUP):
            own = slice(first, first + GROUP)
            px, py = x[own], y[own]
            close = np.flatnonzero(gap(px.min(), px.max(), py.min(), py.max(), boxes) < bound[own].max())
            if not len(close):
                continue
            distance = gap(px[:, None], px[:, None], py[:, None], py[:, None], boxes[:, None, close])
            asked = distance < bound[own, None]
            if only_first:
                asked &= np.arange(len(close)) == distance.argmin(axis=1)[:, None]
            query, tile = np.nonzero(asked)
            queries.append(query + first)
            tiles.append(known.tiles[others[close[tile]]])
    return np.concatenate(queries), np.concatenate(tiles)


def _asked_schema(key: str) -> pa.Schema:
    """A point, its tile, the first other tile it asked, the tile to ask now, and the nearest points known."""
    columns = {key: pa.int64(), "x": pa.float64(), "y": pa.float64(), "w": pa.int64(), "own": pa.int32(), "first": pa.int32(), "ask": pa.int32()}
    return pa.schema([*columns.items(), ("near", pa.list_(pa.float64())), ("weights", pa.list_(pa.int64()))])


def _rows(key: str, group: int, columns: list, near: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
    size = near.shape[1]
    lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, size), pa.int32()), pa.array(np.ascontiguousarray(v).ravel())) for v in (near, weight)]
    x, y, w, own, first, ask = columns
    ask = pa.array(ask, pa.int32(), mask=ask < 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(x), group, np.int64)), *map(pa.array, (x, y, w)), pa.array(own, pa.int32()), pa.array(first, pa.int32()), ask, *lists],
        schema=_asked_schema(key),
    )


def break_radii(coords: DataFrame, key: str, m: int) -> DataFrame:
    """Adds to weighted coordinates (key, x, y, w) the radius within which more than m points of their group lie.

    The point itself and others at the same place count.  The radius is zero where
    more than m points coincide, and null in a group of at most m points.  Distances
    are those of double arithmetic; one that overflows is none.
    """
    needed = m + 1
    tiles = _tiles(coords, key)
    known = coords.sparkSession.sparkContext.broadcast(_Map(tiles, key))
    schema = from_arrow_schema(_asked_schema(key))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nearest points in the own tile, and the nearest tile to ask."""
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        groups, x, y, w, tile = (rows.column(c).to_numpy() for c in (key, "x", "y", "w", "tile"))
        cuts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(groups)], strict=True):
            near, weight = nearest((x[a:b], y[a:b]), np.full(b - a, np.inf), (x[a:b], y[a:b], w[a:b]), needed)
            bound = reached(near, weight, needed)
            query, other = _next_tiles(known.value, groups[a], [tile[0]], x[a:b], y[a:b], bound, True)
            ask = np.full(b - a, -1)
            ask[query] = other
            yield _rows(key, groups[a], [x[a:b], y[a:b], w[a:b], tile[a:b], ask, ask], near, weight)

    def answer(rows: pa.Table, asked: pa.Table, follow: bool) -> pa.Table:
        """Nearest points of one tile for those who ask it; then, to `follow`, all other tiles inside their bounds."""
        found = []
        for group in np.unique(asked.column(key).to_numpy()).tolist():
            own, tile = (t.filter(pc.equal(t.column(key), group)) for t in (asked, rows))
            place = [_curve(t.column("x").to_numpy(), t.column("y").to_numpy()) for t in (own, tile)]
            own, tile = (t.take(np.argsort(p, kind="stable")) for t, p in zip((own, tile), place, strict=True))
            x, y, w, home, first = (own.column(c).to_numpy() for c in ("x", "y", "w", "own", "first"))
            near, weight = (np.array(own.column(c).combine_chunks().flatten()).reshape(-1, needed) for c in ("near", "weights"))
            new, new_weight = nearest((x, y), reached(near, weight, needed), tuple(tile.column(c).to_numpy() for c in ("x", "y", "w")), needed)
            if not follow:  # what a point knew already comes from its other answers
                found.append(_rows(key, group, [x, y, w, home, first, np.full(len(x), -1)], new, new_weight))
                continue
            both, weights = np.concatenate([near, new], axis=1), np.concatenate([weight, new_weight], axis=1)
            order = np.argsort(both, axis=1, kind="stable")[:, :needed]
            near, weight = np.take_along_axis(both, order, 1), np.take_along_axis(weights, order, 1)
            found.append(_rows(key, group, [x, y, w, home, first, np.full(len(x), -1)], near, weight))
            bound = reached(near, weight, needed)
            for at in np.unique(home).tolist():
                mine = np.flatnonzero(home == at)
                query, other = _next_tiles(known.value, group, [at, first[0]], x[mine], y[mine], bound[mine], False)
                query = mine[query]
                found.append(_rows(key, group, [x[query], y[query], w[query], home[query], first[query], other], near[query], weight[query]))
        return pa.Table.from_batches(found, schema=_asked_schema(key))

    def asked(questions: DataFrame, follow: bool) -> DataFrame:
        """Bring questions and tiles together; a tile that very many ask is copied."""
        counts = questions.groupBy("ask").agg(F.ceil(F.count("*") / ASKED_ROWS).cast("int").alias("parts"))
        questions = questions.join(F.broadcast(counts), "ask").withColumn("part", F.pmod(F.xxhash64("x", "y"), "parts").cast("int")).drop("parts")
        copied = tiles.join(F.broadcast(counts), F.col("tile") == F.col("ask")).drop("ask").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

        def run(rows: pa.Table, own: pa.Table) -> pa.Table:
            return answer(rows, own, follow)

        return copied.groupBy("tile", "part").cogroup(questions.groupBy("ask", "part")).applyInArrow(run, schema)

    found = tiles.mapInArrow(search, schema).checkpoint()
    first = asked(found.where("ask IS NOT NULL"), True).checkpoint()
    last = asked(first.where("ask IS NOT NULL"), False)
    answers = found.where("ask IS NULL").union(first.where("ask IS NULL")).union(last)

    pairs = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("near", "weights"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("d2"))

    def add(state, pair):
        total = state.n + pair.weights
        return F.struct(total.alias("n"), F.when((state.n < needed) & (total >= needed), pair.near).otherwise(state.d2).alias("d2"))

    radius = F.sqrt(F.aggregate(pairs, start, add, lambda state: state.d2))
    return answers.groupBy(key, "x", "y").agg(F.first("w").alias("w"), radius.alias("radius"))
