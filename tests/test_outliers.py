"""Outlier operators on hand-sized point sets, against brute force."""


import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointmine.functions.geometry import cell_index
from pointmine.operators import outliers as O

# Ten points with D = 2, M = 3: duplicates, a negative cell, a pair at exactly D.
TEN = [
    (0, 0.1, 0.1), (1, 0.2, 0.3), (2, 0.3, 0.2), (3, 0.3, 0.2), (4, 0.5, 0.5),
    (5, 2.0, 0.2), (6, -2.0, -2.0), (7, 10.0, 10.0), (8, 12.0, 10.0), (9, -8.0, 6.0),
]


def frame(spark, rows, d):
    return spark.createDataFrame(rows, "point_id BIGINT, x DOUBLE, y DOUBLE").select(
        F.lit(1).cast("long").alias("set_id"), "point_id", "x", "y", F.lit(float(d)).alias("d")
    )


def brute(rows, d):
    out = {}
    for pid, x, y in rows:
        out[pid] = sum(1 for _, qx, qy in rows if (qx - x) * (qx - x) + (qy - y) * (qy - y) <= d * d)
    return out


def neighbors(spark, rows, d, limit=None):
    pts = frame(spark, rows, d)
    keys = ["set_id", "d"]
    counted = O.neighbor_weights(O.merge_coincident(pts, keys), keys, limit)
    joined = pts.join(counted.drop("w"), [*keys, "x", "y"])
    return {r.point_id: r.neighbors for r in joined.collect()}


def test_ten_points_exact(spark):
    got = neighbors(spark, TEN, 2.0)
    assert got == {0: 6, 1: 6, 2: 6, 3: 6, 4: 6, 5: 6, 6: 1, 7: 2, 8: 2, 9: 1}
    assert neighbors(spark, TEN, 2.0, F.lit(3)) == {6: 1, 7: 2, 8: 2, 9: 1}


def test_ten_points_cells_and_labels(spark):
    pts = frame(spark, TEN, 2.0)
    keys = ["set_id", "d"]
    lab = O.classify_cells(O.cell_neighborhoods(O.grid_cell_counts(pts, keys), keys), F.lit(3))
    cells = {(r.i, r.j): (r.size, r.n3, r.n7, r.label) for r in lab.collect()}
    assert cells[(0, 0)] == (5, 5, 7, "inlier")
    assert cells[(2, 0)] == (1, 1, 6, "uncertain")
    assert cells[(-3, -3)] == (1, 1, 6, "uncertain")
    assert cells[(14, 14)] == (1, 1, 2, "sure")
    assert cells[(-12, 8)] == (1, 1, 1, "sure")
    counts = O.approx_outlier_counts(lab, ["set_id"]).first()
    assert (counts.sure, counts.uncertain, counts.n_points) == (3, 2, 10)


def test_cell_index_is_floor_division_by_remainder(spark):
    df = spark.createDataFrame([(1.0, 0.1), (-0.1, 0.7), (-0.7, 0.7), (0.0, 0.5), (-0.0, 0.5)], "v DOUBLE, s DOUBLE")
    got = [r[0] for r in df.select(cell_index(F.col("v"), F.col("s"))).collect()]
    assert got == [int(1.0 // 0.1), -1, -1, 0, 0]


def test_empty_and_single_point(spark):
    assert neighbors(spark, [], 1.0) == {}
    assert neighbors(spark, [(5, 3.0, 4.0)], 1.0) == {5: 1}


def test_all_points_equal(spark):
    rows = [(i, 7.5, -2.25) for i in range(40)]
    assert set(neighbors(spark, rows, 0.5).values()) == {40}
    assert neighbors(spark, rows, 0.5, F.lit(39)) == {}


def test_salted_hot_cell(spark, monkeypatch):
    # A dense cell split over several salt buckets gives the same counts.
    monkeypatch.setattr(O, "SALT_ROWS", 7)
    rows = [(i, (i % 13) * 0.05, (i // 13) * 0.05) for i in range(130)] + [(1000, 1.9, 0.0), (1001, -1.3, 0.4)]
    assert neighbors(spark, rows, 1.0) == brute(rows, 1.0)


coords = st.floats(min_value=-20, max_value=20, allow_nan=False).map(lambda v: round(v, 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=40), st.sampled_from([0.5, 1.0, 2.0, 3.5]))
def test_matches_brute_force_and_bounds(spark, pts, d):
    rows = [(i, x, y) for i, (x, y) in enumerate(pts)]
    got = neighbors(spark, rows, d)
    assert got == brute(rows, d)
    m = 3
    frame_ = frame(spark, rows, d)
    keys = ["set_id", "d"]
    lab = O.classify_cells(O.cell_neighborhoods(O.grid_cell_counts(frame_, keys), keys), F.lit(m))
    c = O.approx_outlier_counts(lab, ["set_id"]).first()
    exact = sum(1 for v in got.values() if v <= m)
    assert c.sure <= exact <= c.sure + c.uncertain <= len(rows)


def test_cell_join_beyond_broadcast_bound(spark, monkeypatch):
    # The shuffled cell join, with a hot cell split over salts, gives the same counts.
    from pointmine.operators import groups

    monkeypatch.setattr(O, "CELL_BROADCAST_ROWS", 0)
    monkeypatch.setattr(groups, "HOT_ROWS", 5)
    rows = [(i, (i % 9) * 0.01, (i // 9) * 0.01) for i in range(60)] + [(100 + i, 3.0 * i, 1.0) for i in range(8)]
    assert neighbors(spark, rows, 1.5) == brute(rows, 1.5)
    assert neighbors(spark, rows, 1.5, F.lit(3)) == {k: v for k, v in brute(rows, 1.5).items() if v <= 3}


def test_zero_radius_counts_coinciding_points(spark):
    rows = [(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 0.0, 0.0), (3, -0.0, 0.0), (4, 5.0, 5.0)]
    assert neighbors(spark, rows, 0.0) == {0: 2, 1: 2, 2: 2, 3: 2, 4: 1}
    assert neighbors(spark, rows, 0.0, F.lit(1)) == {4: 1}


def test_grid_rejects_zero_radius(spark, sf0001):
    from pointmine.plans import points

    with pytest.raises(ValueError):
        points.grid_cell_counts(spark, sf0001, d=0.0)


def test_read_point_text_files(spark, tmp_path):
    from pointmine.sources.points import read_point_text, read_points, rejected_point_lines

    # Made-up point files: a header, blank and bad lines, odd spacing.
    (tmp_path / "a.csv").write_text("x,y\n1.5,2\n\n 3 ,\t-4e1\n1,\n")
    (tmp_path / "b.csv").write_text("0.5,0.25\r\nnan,1\r\n7,8,9")
    lines = read_point_text(spark, str(tmp_path), set_id=3, landed_at="2026-01-05 00:00:00")
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.x, r.y) for r in read_points(lines).collect())
    assert got == [("a.csv", 2, 1.5, 2.0), ("a.csv", 4, 3.0, -40.0), ("b.csv", 1, 0.5, 0.25)]
    bad = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no) for r in rejected_point_lines(lines).collect())
    assert bad == [("a.csv", 1), ("a.csv", 5), ("b.csv", 2), ("b.csv", 3)]


def test_join_back_splits_a_repeated_coordinate(spark, monkeypatch):
    # A coordinate shared by many rows is split over salts when joined back.
    from pointmine.operators import groups
    from pointmine.plans.points import point_neighbors

    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(groups, "HOT_ROWS", 4)
    rows = [(i, 1.0, 1.0) for i in range(30)] + [(100, 1.5, 1.0), (101, 9.0, 9.0)]
    got = {r.point_id: r.neighbors for r in point_neighbors(frame(spark, rows, 1.0), ["set_id", "d"]).collect()}
    assert got == brute(rows, 1.0)


def test_large_grids_are_cut_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(O, "TASK_CELLS", 2)
    keys = ["set_id", "d"]
    rows = [(i % 2, 2.0, i * 7.0, i * 3.0) for i in range(60)]
    cells = O.grid_cell_counts(spark.createDataFrame(rows, "set_id BIGINT, d DOUBLE, x DOUBLE, y DOUBLE"), keys)
    cut = O.cell_neighborhoods(cells, keys, 60)
    assert cut.rdd.getNumPartitions() == 30
    assert sorted(cut.collect()) == sorted(O.cell_neighborhoods(cells, keys).collect())


def test_cells_of_a_large_table_are_cut_into_more_parts(spark, sf0001, monkeypatch):
    from pointmine.plans import points
    from pointmine.sources.tables import read_table

    expected = sorted(points.cell_neighborhoods(spark, sf0001).collect())
    monkeypatch.setattr(O, "TASK_CELLS", 100)
    cut = points.cell_neighborhoods(spark, sf0001)
    assert cut.rdd.getNumPartitions() == -(-read_table(spark, sf0001, "points").count() // 100) > 8
    assert sorted(cut.collect()) == expected
