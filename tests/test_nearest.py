"""Break radii equal a search over all pairs."""

import math
import random

import pytest

from pointmine.operators import nearest
from pointmine.plans import points


def plain_radius(points, x, y, m):
    distances = sorted(math.sqrt((a - x) * (a - x) + (b - y) * (b - y)) for a, b in points for _ in range(points[a, b]))
    return distances[m] if len(distances) > m else None


@pytest.mark.parametrize("tile_rows", [20_000, 150])
def test_radii_match_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(nearest, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(nearest, "ASKED_ROWS", 40)
    rng = random.Random(7)
    groups = {
        1: [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(900)] + [(rng.gauss(50, 1e-4), rng.gauss(-3, 1e-4)) for _ in range(300)] + [(rng.uniform(-9000, 9000), 4e5) for _ in range(9)],
        2: [(float(rng.randint(0, 9)), float(rng.randint(0, 9))) for _ in range(500)],
        3: [(1.0, 2.0)] * 5,
        4: [(0.0, -0.0)] * 6 + [(1e100, 1e-300)],
        5: [(i * 0.5, 0.0) for i in range(400)],
    }
    weights = {}
    for group, points in groups.items():
        for p in points:
            weights.setdefault(group, {}).setdefault(p, 0)
            weights[group][p] += 1
    rows = [(g, x, y, w) for g, own in weights.items() for (x, y), w in own.items()]
    coords = spark.createDataFrame(rows, "set_id bigint, x double, y double, w bigint")
    got = {(r.set_id, r.x, r.y): (r.w, r.radius) for r in nearest.break_radii(coords, "set_id", 5).collect()}
    assert got == {(g, x, y): (w, plain_radius(weights[g], x, y, 5)) for g, x, y, w in rows}


def test_no_points(spark):
    coords = spark.createDataFrame([], "set_id bigint, x double, y double, w bigint")
    assert nearest.break_radii(coords, "set_id", 5).count() == 0


def test_outliers_of_any_radius_follow_from_the_break_radius(spark, odd):
    """The exact outliers for a radius are the points whose break radius is larger, or null."""
    radii = {r.point_id: r.radius for r in points.outlier_break_radius(spark, odd).collect()}
    for d in (0.7, 3.3):
        outliers = {r.point_id for r in points.exact_outliers(spark, odd, d).collect()}
        assert {i for i, radius in radii.items() if radius is None or radius > d} == outliers


def test_questions_of_a_task_are_few():
    """Each question carries the distances and weights of six points; a task holds at most 10 MB of them."""
    assert nearest.ASKED_ROWS * 2 * 6 * 8 <= 10_000_000
