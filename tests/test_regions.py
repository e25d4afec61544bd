"""Dense regions equal a plain search over all pairs of points."""

import random

from pointmine.operators.regions import dense_regions
from pointmine.plans import runs


def plain_regions(points, d):
    """Smallest id reachable from each point, by visiting neighbours."""
    region = {}
    for start in sorted(points):
        waiting = [start] if start not in region else []
        while waiting:
            p = waiting.pop()
            if p in region:
                continue
            region[p] = start
            x, y = points[p]
            waiting += [q for q, (a, b) in points.items() if q not in region and (a - x) * (a - x) + (b - y) * (b - y) <= d * d]
    return region


def test_regions_match_a_plain_search(spark):
    rng = random.Random(5)
    groups = {
        (1, 1.0): [(i * 1.0, 0.0) for i in range(700)] + [(701.5, 0.0), (702.0, 0.0)],  # a long chain of steps of exactly d
        (2, 0.7): [(rng.uniform(-12, 12), rng.uniform(-12, 12)) for _ in range(500)],
        (3, 2.0): [(float(rng.randint(-15, 15)), float(rng.randint(-15, 15))) for _ in range(120)],
        (4, 0.5): [(3.0, 3.0)] * 40 + [(1e30, 1.0), (1e30, 1.25), (2e30, 1.0), (1e30, 9.0)],
        (5, 0.05): [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(400)],
    }
    ids = iter(rng.sample(range(10**6), 3000))
    named = {key: {next(ids): p for p in own} for key, own in groups.items()}
    rows = [(*key, i, x, y) for key, own in named.items() for i, (x, y) in own.items()]
    members, regions = dense_regions(spark.createDataFrame(rows, "run_id bigint, d double, point_id bigint, x double, y double"), ["run_id", "d"])
    got = {(r.run_id, r.point_id): r.region for r in members.collect()}
    want = {(key[0], i): region for key, own in named.items() for i, region in plain_regions(own, key[1]).items()}
    assert got == want
    described = {}
    for (run, i), region in want.items():
        described.setdefault((run, region), []).append(next(own[i] for key, own in named.items() if key[0] == run))
    extents = {k: (len(p), min(x for x, _ in p), max(x for x, _ in p), min(y for _, y in p), max(y for _, y in p)) for k, p in described.items()}
    assert {(r.run_id, r.region): (r.n_points, r.min_x, r.max_x, r.min_y, r.max_y) for r in regions.collect()} == extents


def test_regions_hold_all_points_that_are_no_outliers(spark, odd):
    sizes = {r[0]: r[1] for r in runs.dense_regions_job(spark, odd).groupBy("run_id").sum("n_points").collect()}
    report = runs.points_outlier_job(spark, odd).where("status = 'ok'").collect()
    assert sizes == {r.run_id: r.n_points - r.exact for r in report if r.n_points > r.exact}
