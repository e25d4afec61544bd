"""Run-driven and event queries against small independent Python versions."""

import collections
import math

import duckdb
import numpy as np
import pytest

from pointmine.plans import events, items, runs
from tests.test_kcenter_queries import coreset_centers, radius


def table(folder, sql):
    return duckdb.sql(sql.replace("@", folder)).df()


def neighbours(xy, d):
    """Points within d of each point, itself counted."""
    out = []
    for x, y in xy:
        dx, dy = xy[:, 0] - x, xy[:, 1] - y
        out.append(int((dx * dx + dy * dy <= d * d).sum()))
    return np.array(out, int)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf0001):
    return sf0001.replace("sf0.001", request.param)


@pytest.fixture
def outlier_runs(folder):
    """run -> (k, points of its set with their neighbour counts that are outliers)."""
    pts = table(folder, "select point_id, set_id, x, y from '@/points.parquet' where isfinite(x) and isfinite(y)")
    out = {}
    for r in table(folder, "select * from '@/run_params.parquet' where job='outliers' and set_id is not null and d>0 and m>=0 and k>=1 and l>=1").itertuples():
        own = pts[pts.set_id == r.set_id].copy()
        own["neighbors"] = neighbours(own[["x", "y"]].to_numpy(), r.d)
        out[r.run_id] = int(r.k), own[own.neighbors <= r.m].sort_values(["neighbors", "point_id"]), len(own)
    return out


def test_outlier_runs(spark, folder, outlier_runs):
    report = {r.run_id: r for r in runs.points_outlier_job(spark, folder).collect() if r.status == "ok"}
    assert report.keys() == outlier_runs.keys()
    top = collections.defaultdict(list)
    for r in sorted(runs.run_top_outliers(spark, folder).collect()):
        top[r.run_id].append((r.point_id, r.neighbors))
    for run, (k, out, n) in outlier_runs.items():
        assert (report[run].n_points, report[run].exact) == (n, len(out))
        assert report[run].top_ids == out.point_id.tolist()[:k]
        assert top[run] == list(zip(out.point_id, out.neighbors))[:k]


def test_smallest_cells_of_runs(spark, folder, outlier_runs):
    got = collections.defaultdict(list)
    for r in sorted(runs.run_smallest_cells(spark, folder).collect()):
        assert r.size <= r.n3 <= r.n7
        got[r.run_id].append((r.size, r.i, r.j))
    for run, (k, _, n) in outlier_runs.items():
        assert got[run] == sorted(got[run]) and len(got[run]) <= k and (len(got[run]) > 0) == (n > 0)


def test_clustering_without_outliers(spark, sf0001):
    rows = runs.clean_kcenter_job(spark, sf0001).collect()
    exact = {r.run_id: r.exact for r in runs.points_outlier_job(spark, sf0001).collect()}
    whole = {r.run_id: r.radius for r in runs.points_kcenter_job(spark, sf0001).collect()}
    assert rows and all(r.n_removed == exact[r.outlier_run_id] and r.radius_all == whole[r.kcenter_run_id] for r in rows)
    pts = table(sf0001, "select point_id, set_id, x, y from '@/points.parquet' where isfinite(x) and isfinite(y)")
    params = table(sf0001, "select * from '@/run_params.parquet'").set_index("run_id")
    for r in rows[:6]:
        own = pts[pts.set_id == r.set_id]
        o, c = params.loc[r.outlier_run_id], params.loc[r.kcenter_run_id]
        left = own[neighbours(own[["x", "y"]].to_numpy(), o.d) > o.m]
        left = list(left[["point_id", "x", "y"]].itertuples(index=False, name=None))
        centers = coreset_centers(left, int(c.k), int(c.l)) if left else []
        assert r.n_centers == len(centers)
        assert (r.radius is None) == (not left) and (not left or math.isclose(r.radius, radius(left, centers), rel_tol=1e-12, abs_tol=0.0))


def test_events_as_points(spark, folder):
    ev = table(folder, "select event_id, value as x, user_id::double as y from '@/events.parquet' where isfinite(value) and user_id is not null")
    ev["neighbors"] = neighbours(ev[["x", "y"]].to_numpy(), 5.0)
    want = sorted(ev[ev.neighbors <= 5].itertuples(index=False, name=None))
    assert sorted(map(tuple, events.events_exact_outliers(spark, folder).collect())) == want
    top = [tuple(r)[1:] for r in sorted(events.events_top_outliers(spark, folder).collect())]
    assert top == sorted(want, key=lambda r: (r[3], *r[:3]))[:5]
    labels = events.events_outlier_labels(spark, folder).toPandas()
    assert sorted(labels.event_id) == sorted(ev.event_id)
    sure = set(labels[labels.label == "sure"].event_id)
    assert sure <= {r[0] for r in want} <= set(labels[labels.label != "inlier"].event_id)


def test_events_as_items(spark, folder):
    ev = table(folder, "select event_id, floor(value/10)::bigint as item from '@/events.parquet' where isfinite(value)")
    n = math.floor(0.8 * len(ev))
    counts = collections.Counter(ev[ev.event_id < n].item.tolist())
    want = {i: c for i, c in counts.items() if c >= 0.07 * n}
    assert {r["item"]: r["count"] for r in events.events_frequent_items(spark, folder).collect()} == want
    row = events.events_distinct_items(spark, folder).first()
    assert tuple(row) == (sum(counts.values()), len(counts), max(counts))
    for r in events.events_sampled_items(spark, folder).collect():
        assert r.item in counts and (r.sign == "+") == (r.item in want)


def test_session_changes(spark, folder):
    per = collections.defaultdict(collections.Counter)
    for r in items.items(spark, folder).select("session_id", "item").collect():
        per[r.session_id][r.item] += 1
    sessions = table(folder, "select distinct session_id, stream_id, started_at from '@/item_sessions.parquet'")
    want, seen, last = [], collections.defaultdict(set), {}
    for r in sessions.sort_values(["started_at", "session_id"]).itertuples():
        counts = per.get(r.session_id)
        if counts:
            n = sum(counts.values())
            frequent = {i for i, c in counts.items() if c >= 0.07 * n}
            before = last.get(r.stream_id, set())
            want.append((r.session_id, r.stream_id, n, len(counts), len(counts.keys() - seen[r.stream_id]), len(frequent), len(frequent - before), len(before - frequent)))
            seen[r.stream_id] |= counts.keys()
            last[r.stream_id] = frequent
    assert sorted(map(tuple, items.session_change_report(spark, folder).collect())) == sorted(want)
