"""Outlier queries over the curated points table, one problem per point set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmine.functions.geometry import usable
from pointmine.operators import outliers as O
from pointmine.operators.groups import attach_sized
from pointmine.operators.nearest import break_radii
from pointmine.operators.ranking import first_k
from pointmine.sources import points as S
from pointmine.sources.tables import read_table

SET = ["set_id", "d"]


def set_points(spark: SparkSession, folder: str, d: float | None = None) -> DataFrame:
    """Usable points: point_id, set_id, x, y (and the radius d when given)."""
    pts = S.usable_points(read_table(spark, folder, "points")).select("point_id", "set_id", "x", "y")
    if d is not None:
        pts = pts.withColumn("d", F.lit(float(d)))
    return pts


def point_neighbors(pts: DataFrame, keys: list[str], limit=None) -> DataFrame:
    """Neighbour count of every point row (or only of rows within the limit),
    computed once per distinct coordinate and joined back to the rows.  Each
    coordinate knows how many rows share it (w), so a coordinate repeated
    millions of times is split over tasks in the join back."""
    coords = O.merge_coincident(pts, keys)
    counted = O.neighbor_weights(coords, keys, limit).persist()
    return attach_sized(pts, counted, [*keys, "x", "y"], counted.count(), "w")


def outlier_break_radius(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    """For every usable point the radius up to which it is an outlier: the distance
    to its m-th nearest other point.  Null in a set of at most m points."""
    pts = set_points(spark, folder)
    radii = break_radii(O.merge_coincident(pts, ["set_id"]), "set_id", m).persist()
    return attach_sized(pts, radii, ["set_id", "x", "y"], radii.count(), "w").select("point_id", "set_id", "radius")


def count_points(spark: SparkSession, folder: str) -> DataFrame:
    return S.count_points(read_table(spark, folder, "points"))


def assign_shards(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    return S.assign_shards(set_points(spark, folder), shards).select("point_id", "set_id", "shard")


def neighbor_counts(spark: SparkSession, folder: str, d: float = 2.0) -> DataFrame:
    pts = set_points(spark, folder, d)
    return point_neighbors(pts, SET).select("point_id", "set_id", "x", "y", "neighbors")


def exact_outliers(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5) -> DataFrame:
    pts = set_points(spark, folder, d)
    return point_neighbors(pts, SET, F.lit(int(m))).select("point_id", "set_id", "x", "y", "neighbors")


def top_outliers(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5, k: int = 10) -> DataFrame:
    out = exact_outliers(spark, folder, d, m)
    return first_k(out, ["set_id"], ["neighbors", "point_id"], k).select(
        "set_id", F.col("rank").cast("int").alias("rank"), "point_id", "x", "y", "neighbors"
    )


def positive_radius(d: float) -> float:
    """The grid needs a positive radius; exact counts accept 0."""
    if not d > 0:
        raise ValueError(f"the grid radius must be positive, got {d}")
    return float(d)


def _cells(spark: SparkSession, folder: str, d: float) -> DataFrame:
    return O.grid_cell_counts(set_points(spark, folder, positive_radius(d)), SET)


def grid_cell_counts(spark: SparkSession, folder: str, d: float = 2.0) -> DataFrame:
    return _cells(spark, folder, d).select("set_id", "i", "j", "size")


def _neighborhoods(spark: SparkSession, folder: str, d: float) -> DataFrame:
    return O.cell_neighborhoods(_cells(spark, folder, d), SET, read_table(spark, folder, "points").count())


def cell_neighborhoods(spark: SparkSession, folder: str, d: float = 2.0) -> DataFrame:
    return _neighborhoods(spark, folder, d).select("set_id", "i", "j", "size", "n3", "n7")


def _labelled(spark: SparkSession, folder: str, d: float, m: int) -> DataFrame:
    return O.classify_cells(_neighborhoods(spark, folder, d), F.lit(int(m)))


def classify_cells(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5) -> DataFrame:
    return _labelled(spark, folder, d, m).select("set_id", "i", "j", "size", "n3", "n7", "label")


def approx_outlier_counts(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5) -> DataFrame:
    return O.approx_outlier_counts(_labelled(spark, folder, d, m), ["set_id"]).drop("n_points")


def smallest_cells(spark: SparkSession, folder: str, d: float = 2.0, k: int = 10) -> DataFrame:
    return first_k(_cells(spark, folder, d), ["set_id"], ["size", "i", "j"], k).select(
        "set_id", F.col("rank").cast("int").alias("rank"), "i", "j", "size"
    )


def outlier_report(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5) -> DataFrame:
    pts = set_points(spark, folder, positive_radius(d))
    exact = (
        point_neighbors(pts, SET, F.lit(int(m))).groupBy("set_id").agg(F.count(F.lit(1)).alias("exact"))
    )
    approx = O.approx_outlier_counts(_labelled(spark, folder, d, m), ["set_id"])
    return (
        approx.join(exact, "set_id", "left")
        .select("set_id", "n_points", F.coalesce("exact", F.lit(0)).cast("long").alias("exact"), "sure", "uncertain")
    )


def point_outlier_labels(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5) -> DataFrame:
    pts = set_points(spark, folder, positive_radius(d))
    labelled = _labelled(spark, folder, d, m)
    counted = point_neighbors(pts, SET)
    return O.label_rows(O.with_cells(counted), labelled, SET).select(
        "point_id",
        "set_id",
        "i",
        "j",
        "label",
        "neighbors",
        (F.col("neighbors") <= F.lit(int(m))).alias("is_outlier"),
    )


def outlier_param_sweep(
    spark: SparkSession,
    folder: str,
    radii: tuple[float, ...] = (0.5, 1.0, 2.0, 4.0, 8.0),
    limits: tuple[int, ...] = (3, 5, 10),
) -> DataFrame:
    """Sure / uncertain counts per set for every (d, m): each point is
    replicated once per radius (each radius has its own grid), and each cell
    once per limit, by exploding small literal arrays."""
    pts = set_points(spark, folder).withColumn(
        "d", F.explode(F.array(*[F.lit(float(r)) for r in radii]))
    )
    most_cells = len(radii) * read_table(spark, folder, "points").count()
    nb = O.cell_neighborhoods(O.grid_cell_counts(pts, SET), SET, most_cells).withColumn(
        "m", F.explode(F.array(*[F.lit(int(v)).cast("long") for v in limits]))
    )
    return O.approx_outlier_counts(O.classify_cells(nb, F.col("m")), ["set_id", "d", "m"]).select(
        "set_id", "d", "m", "sure", "uncertain"
    )


def point_set_overview(spark: SparkSession, folder: str) -> DataFrame:
    sets = read_table(spark, folder, "point_sets").select("set_id", "name")
    points = read_table(spark, folder, "points").select("set_id", "x", "y")
    ok = usable("x", "y")
    # -0.0 and 0.0 are one coordinate.
    nx = F.when(ok, F.col("x") + F.lit(0.0))
    ny = F.when(ok, F.col("y") + F.lit(0.0))
    per_set = points.groupBy("set_id").agg(
        F.count(F.when(ok, F.lit(1))).alias("n_points"),
        F.count(F.when(~ok, F.lit(1))).alias("n_unusable"),
        F.count_distinct(nx, ny).alias("n_distinct"),
        F.min(F.when(ok, F.col("x"))).alias("min_x"),
        F.max(F.when(ok, F.col("x"))).alias("max_x"),
        F.min(F.when(ok, F.col("y"))).alias("min_y"),
        F.max(F.when(ok, F.col("y"))).alias("max_y"),
    )
    return sets.join(per_set, "set_id", "left").select(
        "set_id",
        "name",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_unusable", F.lit(0)).cast("long").alias("n_unusable"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        "min_x",
        "max_x",
        "min_y",
        "max_y",
    )


def outliers_by_source(spark: SparkSession, folder: str, d: float = 2.0, m: int = 5) -> DataFrame:
    """Per point set and reporting device (source; null as 'unknown'): usable
    points, exact outliers and their share, to spot devices whose readings
    stand apart from their set.  Neighbours are counted within the whole set,
    whatever device reported them."""
    pts = S.usable_points(read_table(spark, folder, "points")).select(
        "point_id", "set_id", "x", "y", F.coalesce("source", F.lit("unknown")).alias("source")
    ).withColumn("d", F.lit(float(d)))
    outliers = point_neighbors(pts.drop("source"), SET, F.lit(int(m))).select("point_id", F.lit(1).alias("outlier"))
    return (
        pts.join(outliers, "point_id", "left")
        .groupBy("set_id", "source")
        .agg(F.count(F.lit(1)).alias("n_points"), F.count("outlier").alias("n_outliers"))
        .withColumn("outlier_share", F.col("n_outliers") / F.col("n_points").cast("double"))
    )
