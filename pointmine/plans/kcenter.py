"""k-center queries over the curated points table, one problem per point set."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmine.operators import kcenter as KC
from pointmine.operators import outliers as O
from pointmine.operators.groups import attach
from pointmine.plans.points import point_neighbors, set_points
from pointmine.sources.points import assign_shards, usable_points
from pointmine.session import work_dir
from pointmine.sources.tables import read_table


def coreset_centers(
    pts: DataFrame, keys: Sequence[str], k, shards, ids: Sequence[str] = ("point_id",)
) -> tuple[DataFrame, int]:
    """Centers of the coreset method per group, persisted, and their row count.
    pts carries a shard column, or shards is the number L used to derive it
    from the first id."""
    keys, ids = list(keys), list(ids)
    if "shard" not in pts.columns:
        pts = assign_shards(pts, shards, ids[0])
    coreset = KC.kcenter_coreset(pts, keys, k, ids)
    if not isinstance(k, int) and k not in keys:
        coreset = coreset.join(pts.select(*keys, k).distinct(), keys)
    centers = KC.kcenter_centers(coreset, keys, k, ids).persist()
    return centers, centers.count()


def assign_points(pts: DataFrame, centers: DataFrame, keys: Sequence[str], n_centers: int) -> DataFrame:
    return KC.nearest_center(pts, centers, keys, n_centers)


def _set_centers(spark: SparkSession, folder: str, k: int, shards: int):
    pts = set_points(spark, folder)
    centers, n = coreset_centers(pts, ["set_id"], k, shards)
    return pts, centers, n


def farthest_first(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    pts = set_points(spark, folder)
    return KC.farthest_first(pts, ["set_id"], k).select("set_id", "rank", "point_id", "x", "y")


def kcenter_coreset(spark: SparkSession, folder: str, k: int = 10, shards: int = 4) -> DataFrame:
    pts = assign_shards(set_points(spark, folder), shards)
    return KC.kcenter_coreset(pts, ["set_id"], k).select("set_id", "shard", "rank", "point_id", "x", "y")


def kcenter_centers(spark: SparkSession, folder: str, k: int = 10, shards: int = 4) -> DataFrame:
    _, centers, _ = _set_centers(spark, folder, k, shards)
    return centers.select("set_id", "rank", "point_id", "x", "y")


def nearest_center(spark: SparkSession, folder: str, k: int = 10, shards: int = 4) -> DataFrame:
    pts, centers, n = _set_centers(spark, folder, k, shards)
    return assign_points(pts, centers, ["set_id"], n).select(
        "point_id", "set_id", "center_rank", F.sqrt("d2").alias("distance")
    )


def kcenter_radius(spark: SparkSession, folder: str, k: int = 10, shards: int = 4) -> DataFrame:
    pts, centers, n = _set_centers(spark, folder, k, shards)
    return KC.radius(assign_points(pts, centers, ["set_id"], n), ["set_id"])


def grid_counts_at(pts: DataFrame, radii: DataFrame, keys: Sequence[str], m, n_groups: int) -> DataFrame:
    """keys + radius, sure, uncertain: grid counts with d = each group's radius
    (null counts where the radius is 0, since the grid is undefined)."""
    keys = list(keys)
    m_col = F.lit(int(m)) if isinstance(m, int) else F.col(m)
    positive = radii.where(F.col("radius") > 0).select(*keys, F.col("radius").alias("d"))
    at = attach(pts, positive, keys, n_groups)
    # A per-group limit is constant within the group, so it is part of the key.
    gkeys = [*keys, "d"] if isinstance(m, int) else [*keys, "d", m]
    cells = O.grid_cell_counts(at, gkeys)
    counts = O.approx_outlier_counts(O.classify_cells(O.cell_neighborhoods(cells, gkeys), m_col), keys)
    # One row per group from each side, combined by aggregation (groups
    # without a grid keep null counts).
    both = radii.select(*keys, "radius", F.lit(None).cast("long").alias("sure"), F.lit(None).cast("long").alias("uncertain"))
    both = both.unionByName(counts.select(*keys, F.lit(None).cast("double").alias("radius"), "sure", "uncertain"))
    return both.groupBy(*keys).agg(F.max("radius").alias("radius"), F.max("sure").alias("sure"), F.max("uncertain").alias("uncertain"))


def kcenter_outliers(spark: SparkSession, folder: str, k: int = 10, shards: int = 4, m: int = 5) -> DataFrame:
    pts, centers, n = _set_centers(spark, folder, k, shards)
    radii = KC.radius(assign_points(pts, centers, ["set_id"], n), ["set_id"]).persist()
    return grid_counts_at(pts, radii, ["set_id"], m, radii.count())


def kcenter_cluster_summary(spark: SparkSession, folder: str, k: int = 10, shards: int = 4) -> DataFrame:
    pts, centers, n = _set_centers(spark, folder, k, shards)
    served = (
        assign_points(pts, centers, ["set_id"], n)
        .groupBy("set_id", "center_rank")
        .agg(F.count(F.lit(1)).alias("n_points"), F.sqrt(F.max("d2")).alias("max_distance"))
    )
    return served.join(
        centers.select("set_id", F.col("rank").alias("center_rank"), "point_id"), ["set_id", "center_rank"]
    ).select("set_id", "center_rank", "point_id", "n_points", "max_distance")


def kcenter_radius_sweep(
    spark: SparkSession, folder: str, ks: tuple[int, ...] = (2, 5, 10, 20, 50), shards: int = 4
) -> DataFrame:
    """Every K runs in the same traversal passes: K is a group key and each
    group stops at its own K."""
    pts = set_points(spark, folder).withColumn("k", F.explode(F.array(*[F.lit(int(v)) for v in ks])))
    keys = ["set_id", "k"]
    centers, n = coreset_centers(pts, keys, "k", shards)
    radii = KC.radius(assign_points(pts, centers, keys, n), keys)
    n_centers = centers.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_centers"))
    return radii.join(n_centers, keys).select("set_id", F.col("k").cast("int").alias("k"), "n_centers", "radius")


def kcenter_single_vs_coreset(spark: SparkSession, folder: str, k: int = 10, shards: int = 4) -> DataFrame:
    pts = set_points(spark, folder)
    single = KC.farthest_first(pts, ["set_id"], k).persist()
    n_single = single.count()
    r_single = KC.radius(assign_points(pts, single, ["set_id"], n_single), ["set_id"]).withColumnRenamed(
        "radius", "radius_single"
    )
    centers, n = coreset_centers(pts, ["set_id"], k, shards)
    r_core = KC.radius(assign_points(pts, centers, ["set_id"], n), ["set_id"]).withColumnRenamed(
        "radius", "radius_coreset"
    )
    return r_single.join(r_core, "set_id").select(
        "set_id",
        "radius_single",
        "radius_coreset",
        F.when(F.col("radius_single") > 0, F.col("radius_coreset") / F.col("radius_single")).alias("ratio"),
    )


def kcenter_exact_outliers(
    spark: SparkSession, folder: str, k: int = 10, shards: int = 4, m: int = 5
) -> DataFrame:
    pts, centers, n = _set_centers(spark, folder, k, shards)
    radii = KC.radius(assign_points(pts, centers, ["set_id"], n), ["set_id"]).persist()
    n_sets = radii.count()
    bounds = grid_counts_at(pts, radii, ["set_id"], m, n_sets)
    at = attach(pts, radii.select("set_id", F.col("radius").alias("d")), ["set_id"], n_sets)
    exact = (
        point_neighbors(at, ["set_id", "d"], F.lit(int(m)))
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return bounds.join(exact, "set_id", "left").select(
        "set_id", "radius", F.coalesce("exact", F.lit(0)).cast("long").alias("exact"), "sure", "uncertain"
    )


MODEL_CUT = datetime(2026, 3, 1, tzinfo=timezone.utc)


def fit_kcenter_model(train: DataFrame, keys: Sequence[str], k: int, shards: int) -> tuple[DataFrame, DataFrame, int]:
    """Centers and radius per group fitted on the training rows."""
    centers, n = coreset_centers(train, keys, k, shards)
    radii = KC.radius(assign_points(train, centers, keys, n), keys)
    return centers, radii, n


def kcenter_model_score(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    shards: int = 4,
    cut: datetime = MODEL_CUT,
    model_dir: str | None = None,
) -> DataFrame:
    """Fits centers on points added before the cut, writes the model (centers
    and radius per set) under model_dir (by default a new folder of the
    checkpoint directory), and scores later points against it."""
    pts = usable_points(read_table(spark, folder, "points")).select("point_id", "set_id", "x", "y", "added_at")
    cut_lit = F.lit(cut).cast("timestamp")
    train = pts.where(F.col("added_at") < cut_lit).drop("added_at")
    later = pts.where(F.col("added_at") >= cut_lit).drop("added_at")
    centers, radii, n = fit_kcenter_model(train, ["set_id"], k, shards)
    model_dir = model_dir or work_dir(spark, "kcenter_model")
    centers.select("set_id", "rank", "point_id", "x", "y").write.mode("overwrite").parquet(f"{model_dir}/centers")
    radii.write.mode("overwrite").parquet(f"{model_dir}/radius")
    radii = spark.read.parquet(f"{model_dir}/radius")
    scored = assign_points(later, centers, ["set_id"], n)
    return attach(scored, radii, ["set_id"], radii.count()).select(
        "point_id",
        "set_id",
        "center_rank",
        F.sqrt("d2").alias("distance"),
        (F.sqrt("d2") > F.col("radius")).alias("beyond"),
    )
