"""Neighbour counts over several tiles equal a search over all pairs."""

import random

import numpy as np
import pytest

from pointmine.operators import tiles


def plain(rows, radius):
    x, y, w = (np.array(c) for c in zip(*rows, strict=True))
    dx, dy = x[:, None] - x, y[:, None] - y
    with np.errstate(over="ignore"):
        return ((dx * dx + dy * dy <= radius * radius) * w).sum(axis=1).tolist()


@pytest.mark.parametrize("tile_rows", [100_000, 90])
@pytest.mark.parametrize("most", [None, 6])
def test_counts_over_tiles(spark, tile_rows, most):
    # Made-up points: dense and wide clusters, a lattice with pairs at exactly the radius, far points.
    rng = random.Random(3)
    groups = {
        1: [(rng.gauss(0, 2), rng.gauss(0, 2), rng.randint(1, 3)) for _ in range(700)] + [(rng.gauss(9, 0.01), 1.0, 1) for _ in range(300)],
        2: [(float(i), float(j), 1) for i in range(20) for j in range(20)],
        3: [(1e300, -1e300, 1), (-1e12, 0.0, 2), (0.0, 0.0, 4)],
    }
    radii = {1: 1.5, 2: 5.0, 3: 0.25}
    coords = spark.createDataFrame([(g, *r) for g, rows in groups.items() for r in rows], "grp bigint, x double, y double, w bigint")
    got = tiles.neighbor_sums(coords, {g: (d, most) for g, d in radii.items()}, tile_rows, 1000).collect()
    expected = [(g, *r, n) for g, rows in groups.items() for r, n in zip(rows, plain(rows, radii[g]), strict=True)]
    assert sorted(map(tuple, got)) == sorted(r for r in expected if most is None or r[4] <= most)


def test_dense_areas_are_counted_by_boxes(monkeypatch):
    """All points of a dense area lie within the radius of each other, so no two are compared."""
    def compared(_):
        raise AssertionError("points were compared")

    monkeypatch.setattr(tiles.np, "count_nonzero", compared)
    rng = np.random.default_rng(5)
    x, y = rng.uniform(0, 1, (2, 50_000))
    assert (tiles.count_within((x, y), (x, y, np.ones(50_000, np.int64)), 2.0) == 50_000).all()


def test_a_limit_is_exceeded_by_the_nearest(monkeypatch):
    """In a dense area a few points near by exceed the limit, so the others are not compared."""
    compared = []
    count = np.count_nonzero
    monkeypatch.setattr(tiles.np, "count_nonzero", lambda row: compared.append(len(row)) or count(row))
    rng = np.random.default_rng(5)
    x, y = rng.uniform(0, 10, (2, 20_000))
    assert (tiles.count_within((x, y), (x, y, np.ones(20_000, np.int64)), 0.5, most=5) > 5).all()
    assert sum(compared) < 20_000 * 1_000
