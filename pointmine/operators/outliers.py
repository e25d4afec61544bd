"""Distance-based outliers: exact neighbour counts and the grid approximation.

All operators work on many independent point sets at once.  A frame carries
group key columns (for example set_id, or run_id) plus x, y and a double
column d, the radius, which is constant within a group and is part of the key
list.  Points of different groups never interact.

Grid approximation (sure / uncertain cells)
-------------------------------------------
Points map to square cells of side d / (2*sqrt(2)).  n3 and n7 are the point
counts of the 3x3 and 7x7 blocks around a cell, so n3 <= nbr(p) <= n7 for any
point p of the cell.  Cells are shuffled in blocks of 32x32 with a margin of
three cells, and sums over the 49 cells around each are made within the block.

Exact neighbour counts
----------------------
Coinciding points are merged into one weighted row first, so a coordinate
repeated millions of times is a single row everywhere.  The rows are cut into
tiles of about equal numbers (see tiles.py).  Rounded subtraction, squaring and
addition are monotone, so the squared distance computed from box extremes bounds
the computed squared distance of every point pair of two boxes.  Boxes whose
pairs are all within d, or all beyond it, are settled without looking at points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmine.functions.geometry import cell_index, cell_side
from pointmine.operators.groups import attach, attach_sized
from pointmine.operators.tiles import neighbor_sums

# Offsets (a, b) of the 7x7 block, a and b in -3..3; the 3x3 block is the part
# with |a|, |b| <= 1.  Cells four or more steps apart are at least 3 sides =
# 1.06*d apart, so the 7x7 block also holds every cell that can contain a
# neighbour within d.

# Rows whose neighbours one task counts; a denser area is split over tasks.
SALT_ROWS = 100_000

# Outlines of tiles are broadcast, so there are at most this many tiles.
CELL_BROADCAST_ROWS = 100_000

# Cells of which one task sums the surroundings; a larger grid is cut into more parts.
TASK_CELLS = 50_000

SURE, UNCERTAIN, INLIER = "sure", "uncertain", "inlier"


def _offsets() -> Column:
    """explode of the 49 offsets as a struct (a, b).  sequence(0, 48) folds to
    a constant array and a, b are plain arithmetic, so the stage stays in
    generated code (a lambda such as transform would be interpreted per row)."""
    k = F.explode(F.sequence(F.lit(0), F.lit(48)))
    return k


def _ab(k: Column) -> tuple[Column, Column]:
    return (F.floor(k / 7) - 3).cast("int"), (k % 7 - 3).cast("int")


def with_cells(pts: DataFrame) -> DataFrame:
    """Adds the grid cell (i, j) of every point, using the row's radius d."""
    side = cell_side(F.col("d"))
    return pts.withColumn("i", cell_index(F.col("x"), side)).withColumn("j", cell_index(F.col("y"), side))


def _weight(pts: DataFrame) -> Column:
    return F.col("w") if "w" in pts.columns else F.lit(1).cast("long")


def grid_cell_counts(pts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys + i, j, size: one row per non-empty cell; size counts points with
    their multiplicity."""
    keys = list(keys)
    return with_cells(pts).groupBy(*keys, "i", "j").agg(F.sum(_weight(pts)).cast("long").alias("size"))


def cell_neighborhoods(cells: DataFrame, keys: Sequence[str], most_cells: int = 0) -> DataFrame:
    """Adds n3 and n7 to every non-empty cell (both include the cell).

    Cells travel in blocks of 32x32: a cell is sent to its own block and, near
    an edge, to the blocks next to it, 1.4 times on average.  Within a block it
    adds its size to the 49 cells around it, and one aggregation in the same
    task yields size, n3 and n7.  Targets without an own entry are empty cells
    and are dropped.  With most_cells, a bound on the number of cells, the memory
    of a task does not grow with it."""
    keys = list(keys)
    a, b = _ab(F.col("o"))
    own = (a == 0) & (b == 0)
    block = [*keys, "bi", "bj"]
    emitted = (
        in_blocks(cells.select(*keys, "i", "j", "size"), keys, -(-most_cells // TASK_CELLS))
        .select(*block, "i", "j", "size", _offsets().alias("o"))
        .select(
            *block,
            (F.col("i") + a).alias("i"),
            (F.col("j") + b).alias("j"),
            F.when(own, F.col("size")).alias("own"),
            F.when((F.abs(a) <= 1) & (F.abs(b) <= 1), F.col("size")).otherwise(F.lit(0)).alias("s3"),
            F.col("size").alias("s7"),
        )
        .where((_block("i") == F.col("bi")) & (_block("j") == F.col("bj")))
    )
    return (
        emitted.groupBy(*block, "i", "j")
        .agg(
            F.sum("own").cast("long").alias("size"),
            F.sum("s3").cast("long").alias("n3"),
            F.sum("s7").cast("long").alias("n7"),
        )
        .where(F.col("size").isNotNull())
        .drop("bi", "bj")
    )


def _block(index: str, step: int = 0) -> Column:
    """Number of the 32-cell block that holds a cell index, or one a few steps away."""
    return F.shiftright(F.col(index) + F.lit(step), 5)


def in_blocks(cells: DataFrame, keys: Sequence[str], parts: int = 0) -> DataFrame:
    """Cells with the block (bi, bj) of every cell within three steps, partitioned by block
    into the session's number of partitions, or into parts if that is more.

    A radius among the keys takes no part in the partitioning: Spark groups by a
    normalised form of doubles, and would shuffle once more."""
    keys = [k for k in keys if cells.schema[k].dataType.simpleString() != "double"]
    near = [F.explode(F.array_distinct(F.array(_block(c, -3), _block(c, 3)))) for c in ("i", "j")]
    sent, by = cells.withColumn("bi", near[0]).withColumn("bj", near[1]), [*keys, "bi", "bj"]
    usual = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(parts, *by) if parts > usual else sent.repartition(*by)


def label_rows(rows: DataFrame, labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the label of its cell to every row with a cell (i, j).  Cells know
    their size, so a cell with very many rows is spread over tasks."""
    labelled = labelled.select(*keys, "i", "j", "label", "size").persist()
    return attach_sized(rows, labelled, [*keys, "i", "j"], labelled.count(), "size")


def cell_label(m: Column) -> Column:
    return (
        F.when(F.col("n7") <= m, F.lit(SURE))
        .when(F.col("n3") <= m, F.lit(UNCERTAIN))
        .otherwise(F.lit(INLIER))
    )


def classify_cells(neighborhoods: DataFrame, m: Column) -> DataFrame:
    """Adds label: sure when n7 <= m, uncertain when n3 <= m < n7, else inlier."""
    return neighborhoods.withColumn("label", cell_label(m))


def approx_outlier_counts(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: all points (n_points) and the points in sure cells and in
    uncertain cells (0 when none)."""
    keys = list(keys)
    return labelled.groupBy(*keys).agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("label") == SURE, F.col("size"))), F.lit(0)).cast("long").alias("sure"),
        F.coalesce(F.sum(F.when(F.col("label") == UNCERTAIN, F.col("size"))), F.lit(0))
        .cast("long")
        .alias("uncertain"),
    )


# ---------------------------------------------------------------------------
# Exact neighbour counts
# ---------------------------------------------------------------------------


def merge_coincident(pts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys + x, y, w: coinciding points of a group become one weighted row."""
    keys = list(keys)
    return pts.groupBy(*keys, "x", "y").agg(F.sum(_weight(pts)).cast("long").alias("w"))


def neighbor_weights(coords: DataFrame, keys: Sequence[str], limit: Column | None = None) -> DataFrame:
    """keys + x, y, w, neighbors for every weighted coordinate row.

    neighbors is the total weight of rows of the same group with
    dx*dx + dy*dy <= d*d (closed ball, the row itself included); d may be 0.  With a
    limit, a value per group, only rows with neighbors <= limit are returned, and
    dense regions are left as soon as their count exceeds it.
    """
    keys = list(keys)
    most = F.lit(None) if limit is None else limit
    # With d = 0 only coinciding points are neighbours, and they are one
    # weighted row already; tiles need a positive radius.
    at_zero = coords.where(F.col("d") <= 0).select(*keys, "x", "y", "w", F.col("w").alias("neighbors"))
    if limit is not None:
        at_zero = at_zero.where(F.col("neighbors") <= limit)
    coords = coords.where(F.col("d") > 0).persist()
    # One row per group, numbered in the order of its keys.
    groups = coords.select(*keys).distinct().dropna().withColumn("grp", F.row_number().over(Window.orderBy(*keys)).cast("long"))
    groups = groups.withColumn("_most", most.cast("long")).persist()
    problems = {r.grp: (r.d, r._most) for r in groups.select("grp", "d", "_most").collect()}
    if not problems:
        return at_zero
    numbered = attach(coords, groups.select(*keys, "grp"), keys, len(problems))
    counted = neighbor_sums(numbered, problems, SALT_ROWS, max(1, CELL_BROADCAST_ROWS))
    coords.unpersist()
    counted = attach(counted, groups.select("grp", *keys), ["grp"], len(problems))
    return counted.select(*keys, "x", "y", "w", "neighbors").unionByName(at_zero)
