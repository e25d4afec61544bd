"""k-center queries over a whole small table, against plain Python."""

import math

import numpy as np
import pyarrow.parquet as pq

from pointmine.plans import items, kcenter, runs, streams
from tests.test_kcenter import traverse


def usable(folder):
    t = pq.read_table(f"{folder}/points.parquet", columns=["point_id", "set_id", "x", "y"]).to_pandas()
    t = t[np.isfinite(t.x.astype(float)) & np.isfinite(t.y.astype(float))]
    return {s: [(int(r.point_id), float(r.x), float(r.y)) for r in g.itertuples()] for s, g in t.groupby("set_id")}


def coreset_centers(rows, k, shards):
    core = []
    for sh in range(shards):
        part = [r for r in rows if r[0] % shards == sh]
        picked = set(traverse(part, k))
        core += [r for r in part if r[0] in picked]
    order = traverse(core, k)
    by_id = {r[0]: r for r in core}
    return [by_id[i] for i in order]


def radius(rows, centers):
    return math.sqrt(max(min((x - cx) * (x - cx) + (y - cy) * (y - cy) for _, cx, cy in centers) for _, x, y in rows))


def test_farthest_first_and_coreset_centers(spark, sf0001):
    sets = usable(sf0001)
    ff = kcenter.farthest_first(spark, sf0001, k=10).toPandas()
    cc = kcenter.kcenter_centers(spark, sf0001, k=10, shards=4).toPandas()
    for s, rows in sets.items():
        assert list(ff[ff.set_id == s].sort_values("rank").point_id) == traverse(rows, 10)
        assert list(cc[cc.set_id == s].sort_values("rank").point_id) == [r[0] for r in coreset_centers(rows, 10, 4)]


def test_radius_and_summary(spark, sf0001):
    sets = usable(sf0001)
    rad = kcenter.kcenter_radius(spark, sf0001).toPandas().set_index("set_id").radius
    summ = kcenter.kcenter_cluster_summary(spark, sf0001).toPandas()
    for s, rows in sets.items():
        want = radius(rows, coreset_centers(rows, 10, 4))
        assert math.isclose(rad[s], want, rel_tol=1e-12, abs_tol=0.0)
        part = summ[summ.set_id == s]
        assert part.n_points.sum() == len(rows)
        assert math.isclose(part.max_distance.max(), want, rel_tol=1e-12, abs_tol=0.0)


def test_single_traversal_is_one_shard(spark, sf0001):
    out = kcenter.kcenter_single_vs_coreset(spark, sf0001).toPandas()
    for s, rows in usable(sf0001).items():
        row = out[out.set_id == s].iloc[0]
        want = radius(rows, [r for r in rows if r[0] in set(traverse(rows, 10))])
        assert math.isclose(row.radius_single, want, rel_tol=1e-12, abs_tol=0.0)


def test_stream_jobs_equal_their_table_forms(spark, sf0001):
    got = streams.stream_frequent_job(spark, sf0001).toPandas().sort_values(["run_id", "session_id", "method", "item"]).reset_index(drop=True)
    want = runs.frequent_run_table(runs.frequent_run_results(spark, sf0001)).toPandas().sort_values(["run_id", "session_id", "method", "item"]).reset_index(drop=True)
    assert got.equals(want)
    got = streams.stream_distinct_job(spark, sf0001).toPandas().sort_values(["run_id", "session_id"]).reset_index(drop=True)
    want = runs.distinct_run_summary(*runs.distinct_run_ledger(spark, sf0001, items.items(spark, sf0001))).toPandas().sort_values(["run_id", "session_id"]).reset_index(drop=True)
    assert got.equals(want)


def test_radius_for_several_numbers_of_centers(spark, sf0001):
    sets = usable(sf0001)
    got = {(r.set_id, r.k): r.radius for r in kcenter.kcenter_radius_sweep(spark, sf0001, (2, 10)).collect()}
    assert got.keys() == {(s, k) for s in sets for k in (2, 10)}
    for (s, k), found in got.items():
        assert found == radius(sets[s], coreset_centers(sets[s], k, 4))


def test_outliers_at_the_radius(spark, sf0001):
    sets = usable(sf0001)
    exact = {r.set_id: r for r in kcenter.kcenter_exact_outliers(spark, sf0001).collect()}
    grid = {r.set_id: r for r in kcenter.kcenter_outliers(spark, sf0001).collect()}
    assert exact.keys() == grid.keys() == sets.keys()
    for s, rows in sets.items():
        row = exact[s]
        assert row.radius == radius(rows, coreset_centers(rows, 10, 4))
        near = [sum((a - x) * (a - x) + (b - y) * (b - y) <= row.radius * row.radius for _, a, b in rows) for _, x, y in rows]
        assert row.exact == sum(n <= 5 for n in near)
        assert (grid[s].radius, grid[s].sure, grid[s].uncertain) == (row.radius, row.sure, row.uncertain)
        assert row.sure is None or row.sure <= row.exact <= row.sure + row.uncertain
