"""k-center traversal against a plain Python traversal, on both execution paths."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pointmine.operators import kcenter as KC
from tests.test_outliers import TEN


def traverse(rows, k):
    """Reference traversal over (id, x, y) rows: lowest id first, farthest
    next with ties to the lowest id, stop at k or at distance 0."""
    rows = sorted(rows)
    if not rows:
        return []
    picked = [rows[0]]
    near = {r[0]: (r[1] - rows[0][1]) ** 2 + (r[2] - rows[0][2]) ** 2 for r in rows}
    while len(picked) < k:
        best = max(rows, key=lambda r: (near[r[0]], -r[0]))
        if near[best[0]] <= 0:
            break
        picked.append(best)
        for r in rows:
            dx, dy = r[1] - best[1], r[2] - best[2]
            near[r[0]] = min(near[r[0]], dx * dx + dy * dy)
    return [r[0] for r in picked]


def frame(spark, rows, shards=None):
    df = spark.createDataFrame(rows, "point_id BIGINT, x DOUBLE, y DOUBLE").withColumn("set_id", F.lit(1).cast("long"))
    if shards:
        df = df.withColumn("shard", F.pmod("point_id", F.lit(shards)).cast("int"))
    return df


def ids(df, by=("set_id",)):
    return [r.point_id for r in df.orderBy(*by, "rank").collect()]


@pytest.mark.parametrize("path", ["local", "distributed"])
def test_ten_points_coreset(spark, path):
    fn = KC.farthest_first if path == "local" else KC.farthest_first_distributed
    pts = frame(spark, TEN, 2)
    core = fn(pts, ["set_id", "shard"], 3)
    assert sorted(ids(core.where("shard = 0"))) == sorted([0, 8, 6])
    assert sorted(ids(core.where("shard = 1"))) == sorted([1, 7, 9])
    centers = fn(core.drop("rank", "shard"), ["set_id"], 3)
    assert ids(centers) == [0, 8, 9]


def test_stops_at_distinct_points(spark):
    assert len(ids(KC.farthest_first(frame(spark, TEN), ["set_id"], 20))) == 9
    assert len(ids(KC.farthest_first_distributed(frame(spark, TEN), ["set_id"], 20))) == 9


def test_random_sets_match_reference(spark):
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(-50, 50)), float(rnd.randint(-50, 50))) for i in range(300)]
    want = traverse(rows, 12)
    assert ids(KC.farthest_first(frame(spark, rows), ["set_id"], 12)) == want
    assert ids(KC.farthest_first_distributed(frame(spark, rows), ["set_id"], 12)) == want


def test_one_shard_equals_single_traversal(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.random() * 10, rnd.random() * 10) for i in range(200)]
    pts = frame(spark, rows, 1)
    core = KC.kcenter_coreset(pts, ["set_id"], 8)
    assert ids(KC.kcenter_centers(core, ["set_id"], 8)) == traverse(rows, 8)


def test_nearest_center_and_radius(spark):
    rows = [(i, float(i), 0.0) for i in range(10)]
    pts = frame(spark, rows)
    centers = KC.farthest_first(pts, ["set_id"], 3).persist()
    assigned = KC.nearest_center(pts, centers, ["set_id"], centers.count())
    radius = KC.radius(assigned, ["set_id"]).first().radius
    cs = [(r.rank, r.x) for r in centers.collect()]
    want = max(min(abs(x - cx) for _, cx in cs) for _, x, _ in rows)
    assert math.isclose(radius, want)


def test_large_groups_take_the_distributed_path(spark, monkeypatch):
    # With a bound of 50 points, the 300-point group runs distributed rounds
    # and the small group the local kernel; both match the reference.
    rnd = random.Random(11)
    big = [(i, float(rnd.randint(-40, 40)), float(rnd.randint(-40, 40))) for i in range(300)]
    small = [(1000 + i, float(i), 1.0) for i in range(20)]
    monkeypatch.setattr(KC, "LOCAL_MAX_POINTS", 50)
    df = frame(spark, big).union(frame(spark, small).withColumn("set_id", F.lit(2).cast("long")))
    out = KC.farthest_first(df, ["set_id"], 6)
    assert [r.point_id for r in out.where("set_id = 1").orderBy("rank").collect()] == traverse(big, 6)
    assert [r.point_id for r in out.where("set_id = 2").orderBy("rank").collect()] == traverse(small, 6)


def test_a_traversal_holds_little_besides_its_rows():
    """Made-up points; only coordinates, an order and distances are held as arrays."""
    n = 200_000
    x, y = np.random.default_rng(1).uniform(0, 1, (2, n))
    table = pa.table({"set_id": np.ones(n, np.int64), "point_id": np.arange(n)[::-1], "x": x, "y": y, "_k": np.full(n, 5)})
    tracemalloc.start()
    found = KC._local_kernel(["set_id"], ["point_id"])(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("point_id")[0].as_py() == 0 and found.column("rank").to_pylist() == [1, 2, 3, 4, 5]
    assert peak < 10 * 8 * n
