"""Geometry expressions: usable coordinates, squared distance and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid cells have side D / (2*sqrt(2)): a 3x3 block around a cell then lies
# within D of any of its points, and anything outside the 7x7 block lies
# farther than D.
CELL_DIVISOR = 2.0 * math.sqrt(2.0)

INF = float("inf")

# Cell indexes stay within this bound, so that steps to neighbouring cells fit
# BIGINT.  Points beyond it share the outermost cells.
FARTHEST_CELL = 2.0**62


def finite(c: Column) -> Column:
    """True when c is non-null, not NaN and not infinite (never null)."""
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def usable(x: str = "x", y: str = "y") -> Column:
    """A point is usable when both coordinates are finite."""
    return finite(F.col(x)) & finite(F.col(y))


def sq_dist(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """dx*dx + dy*dy in double, with dx = x2 - x1, in exactly that order."""
    dx = x2 - x1
    dy = y2 - y1
    return dx * dx + dy * dy


def cell_side(d: Column) -> Column:
    return d / F.lit(CELL_DIVISOR)


def cell_index(v: Column, side: Column) -> Column:
    """Floor division of a double by the cell side, computed through the exact
    remainder: f = v % side (sign of v); round((v - f) / side), minus one when
    f is negative.  Unlike floor(v / side) this never moves a value that sits
    on a cell edge into the next cell (1.0 with side 0.1 gives 9)."""
    f = v % side
    q = F.least(F.greatest(F.round((v - f) / side), F.lit(-FARTHEST_CELL)), F.lit(FARTHEST_CELL)).cast("long")
    return q - F.when(f < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def min_abs_gap(lo_a: Column, hi_a: Column, lo_b: Column, hi_b: Column) -> Column:
    """Smallest |b - a| over the two intervals as computed in double (0 when
    they may overlap)."""
    low = lo_b - hi_a
    high = hi_b - lo_a
    return F.when(low > 0, low).when(high < 0, -high).otherwise(F.lit(0.0))
