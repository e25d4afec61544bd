"""Daily alerts equal a plain count of the points up to each day."""

import datetime
import random

import pytest
from pointmine.plans import runs
from pointmine.session import work_dir

COLUMNS = "point_id bigint, set_id bigint, x double, y double, source string, added_at timestamp"


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented points of three sets over six days, and the folders that hold them day by day."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        kind = rng.random()
        x, y = (rng.gauss(0, 3), rng.gauss(0, 3)) if kind < 0.6 else (5.0, 5.0) if kind < 0.7 else (float(rng.randint(-9, 9)), float(rng.randint(-9, 9)))
        time = datetime.datetime(2026, 1, 5) + datetime.timedelta(hours=rng.randrange(6 * 24))
        rows.append((i * 7919 % 10007, rng.randint(1, 3), None if kind > 0.99 else x, y, None, time))
    runs_ = [(1, "outliers", 1, 1.0, 3), (2, "outliers", 1, 2.0, 5), (3, "outliers", 2, 0.8, 0), (4, "outliers", 3, 0.0, 5), (5, "outliers", 3, 1.5, 4)]
    params = [(r, job, s, None, d, m, 5, 2, None, None, None, None, None, None, None, None) for r, job, s, d, m in runs_]
    schema = "run_id bigint, job string, set_id bigint, stream_id bigint, d double, m bigint, k bigint, l bigint, n bigint, phi double, epsilon double, delta double, threshold bigint, seed bigint, note string, created_at timestamp"
    folders = {}
    for days in (4, 6):
        folders[days] = work_dir(spark, "made_up")
        known = [r for r in rows if r[5] < datetime.datetime(2026, 1, 5 + days)]
        spark.createDataFrame(known, COLUMNS).write.parquet(f"{folders[days]}/points.parquet")
        spark.createDataFrame(params, schema).write.parquet(f"{folders[days]}/run_params.parquet")
    want = {}
    for run, _, set_id, d, m in runs_:
        own = [r for r in rows if r[1] == set_id and r[2] is not None and d > 0]
        for _, _, x, y, _, time in own:
            near = [r[5].date() for r in own if (r[2] - x) * (r[2] - x) + (r[3] - y) * (r[3] - y) <= d * d]
            alert = sum(day <= time.date() for day in near) <= m
            counts = want.setdefault((run, time.date()), [0, 0, 0])
            counts[0] += 1
            counts[1] += alert
            counts[2] += alert and len(near) <= m
    return folders, want


def report(frame):
    return {(r.run_id, r.day): [r.n_new, r.n_alerts, r.n_lasting] for r in frame.collect()}


def test_days_one_after_the_other_and_a_repeated_day(spark, made_up):
    folders, want = made_up
    out = work_dir(spark, "alerts")
    runs.daily_outlier_alerts(spark, folders[4], out)
    assert report(runs.daily_outlier_alerts(spark, folders[6], out, "2026-01-09")) == want
    stored = sorted(map(tuple, spark.read.parquet(f"{out}/alerts").collect()), key=str)
    assert report(runs.daily_outlier_alerts(spark, folders[6], out, "2026-01-10")) == want
    assert sorted(map(tuple, spark.read.parquet(f"{out}/alerts").collect()), key=str) == stored


def test_lasting_alerts_are_the_exact_outliers(spark, odd):
    sums = runs.daily_outlier_alerts(spark, odd).groupBy("run_id").sum("n_new", "n_lasting").collect()
    exact = {r.run_id: (r.n_points, r.exact) for r in runs.points_outlier_job(spark, odd).where("n_points > 0").collect()}
    assert {r[0]: (r[1], r[2]) for r in sums} == exact
