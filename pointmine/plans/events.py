"""Outlier, clustering and item queries over event rows and embeddings.

Event rows become points (x = value, y = user_id as a double) and items
(floor(value / 10) at position event_id).  Repeated rows each count, so the
exact counts work on weighted coordinates and join back to the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmine.functions.geometry import finite
from pointmine.operators import frequent as FR
from pointmine.operators import kcenter as KC
from pointmine.operators import outliers as O
from pointmine.operators.ranking import first_k
from pointmine.plans.kcenter import grid_counts_at
from pointmine.plans.points import point_neighbors
from pointmine.sources.tables import read_table

ONE = ["g", "d"]


def event_points(spark: SparkSession, folder: str, d: float | None = None) -> DataFrame:
    ev = read_table(spark, folder, "events")
    pts = ev.where(finite(F.col("value")) & F.col("user_id").isNotNull()).select(
        F.lit(0).alias("g"), "event_id", F.col("value").alias("x"), F.col("user_id").cast("double").alias("y")
    )
    return pts if d is None else pts.withColumn("d", F.lit(float(d)))


def _labelled(pts: DataFrame, m: int) -> DataFrame:
    return O.classify_cells(O.cell_neighborhoods(O.grid_cell_counts(pts, ONE), ONE), F.lit(int(m)))


def events_approx_outliers(spark: SparkSession, folder: str, d: float = 5.0, m: int = 5) -> DataFrame:
    pts = event_points(spark, folder, d)
    return O.approx_outlier_counts(_labelled(pts, m), []).select("n_points", "sure", "uncertain")


def _event_neighbors(pts: DataFrame, limit=None) -> DataFrame:
    return point_neighbors(pts, ONE, limit)


def events_exact_outliers(spark: SparkSession, folder: str, d: float = 5.0, m: int = 5) -> DataFrame:
    pts = event_points(spark, folder, d)
    return _event_neighbors(pts, F.lit(int(m))).select("event_id", "x", "y", "neighbors")


def events_top_outliers(spark: SparkSession, folder: str, d: float = 5.0, m: int = 5, k: int = 5) -> DataFrame:
    out = _event_neighbors(event_points(spark, folder, d), F.lit(int(m)))
    return first_k(out, ["g"], ["neighbors", "event_id", "x", "y"], k).select(
        F.col("rank").cast("int").alias("rank"), "event_id", "x", "y", "neighbors"
    )


def events_outlier_labels(spark: SparkSession, folder: str, d: float = 5.0, m: int = 5) -> DataFrame:
    pts = event_points(spark, folder, d)
    labels = _labelled(pts, m)
    return O.label_rows(O.with_cells(pts), labels, ONE).select("event_id", "i", "j", "label")


def events_kcenter_outliers(
    spark: SparkSession, folder: str, k: int = 50, shards: int = 4, m: int = 10
) -> DataFrame:
    pts = event_points(spark, folder).withColumn("shard", F.pmod(F.col("event_id"), F.lit(int(shards))).cast("int"))
    ids = ["event_id", "x", "y"]
    coreset = KC.kcenter_coreset(pts, ["g"], k, ids)
    centers = KC.kcenter_centers(coreset, ["g"], k, ids).persist()
    n_centers = centers.count()
    radii = KC.radius(KC.nearest_center(pts.drop("shard"), centers, ["g"], n_centers), ["g"]).persist()
    out = grid_counts_at(pts.drop("shard"), radii, ["g"], m, radii.count())
    # One row even without events: no centers, and nothing to measure.
    return out.agg(
        F.lit(int(n_centers)).alias("n_centers"),
        F.max("radius").alias("radius"),
        F.max("sure").alias("sure"),
        F.max("uncertain").alias("uncertain"),
    )


def embedding_outliers(spark: SparkSession, folder: str, d: float = 0.05, m: int = 5) -> DataFrame:
    emb = read_table(spark, folder, "embeddings")
    x = F.get(F.col("embedding"), 0).cast("double")
    y = F.get(F.col("embedding"), 1).cast("double")
    pts = emb.where(finite(x) & finite(y)).select(F.lit(0).alias("g"), x.alias("x"), y.alias("y"), F.lit(float(d)).alias("d"))
    coords = O.merge_coincident(pts, ONE)
    exact = O.neighbor_weights(coords, ONE, F.lit(int(m))).select("g", F.lit(None).cast("long").alias("n_points"), F.col("w").alias("exact"), F.lit(None).cast("long").alias("sure"), F.lit(None).cast("long").alias("uncertain"))
    approx = O.approx_outlier_counts(_labelled(pts, m), ["g"]).select("g", "n_points", F.lit(0).cast("long").alias("exact"), "sure", "uncertain")
    # Both parts are summed in one aggregation instead of joined.
    none = F.lit(0).cast("long")
    return approx.unionByName(exact).agg(
        F.coalesce(F.max("n_points"), none).alias("n_points"),
        F.coalesce(F.sum("exact"), none).alias("exact"),
        F.coalesce(F.max("sure"), none).alias("sure"),
        F.coalesce(F.max("uncertain"), none).alias("uncertain"),
    )


def event_items(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Prefix of the event item table (g, seq, item) and its n: items are
    floor(value / 10) at seq = event_id; n is 80% of the rows with a finite
    value, and the prefix keeps rows with event_id < n."""
    ev = read_table(spark, folder, "events").where(finite(F.col("value")))
    rows = ev.select(F.lit(0).alias("g"), F.col("event_id").alias("seq"), F.floor(F.col("value") / 10).cast("long").alias("item"))
    n_rows = rows.count()
    n = int(math.floor(0.8 * n_rows))
    return rows.where(F.col("seq") < F.lit(n)), n


def _event_params(spark: SparkSession, n: int, phi: float, epsilon: float, delta: float, seed: int) -> DataFrame:
    params = spark.createDataFrame(
        [(0, n, float(phi), float(epsilon), float(delta), int(seed))],
        "g INT, n BIGINT, phi DOUBLE, epsilon DOUBLE, delta DOUBLE, seed BIGINT",
    )
    return FR.derive_params(params)


def events_frequent_items(spark: SparkSession, folder: str, phi: float = 0.07) -> DataFrame:
    items, n = event_items(spark, folder)
    params = _event_params(spark, n, phi, 0.02, 0.1, 42)
    return FR.frequent_items(FR.item_counts(items, ["g"]), params, ["g"], 1).select("item", "count")


def events_sampled_items(
    spark: SparkSession, folder: str, phi: float = 0.07, epsilon: float = 0.02, delta: float = 0.1, seed: int = 42
) -> DataFrame:
    items, n = event_items(spark, folder)
    items = items.persist()
    params = _event_params(spark, n, phi, epsilon, delta, seed).persist()
    max_m = int(math.ceil(1.0 / phi))
    truth = FR.frequent_items(FR.item_counts(items, ["g"]), params, ["g"], 1)
    res = FR.reservoir_sample(items, params, ["g"], 1, max_m).select("g", "item").distinct().withColumn(
        "method", F.lit("reservoir")
    )
    sticky = FR.sticky_frequent_items(FR.sticky_counts(items, params, ["g"], 1), params, ["g"], 1)
    est = res.unionByName(sticky.select("g", "item").withColumn("method", F.lit("sticky")))
    return FR.label_estimates(est, truth, ["g"]).select("method", "item", "sign")


def events_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    items, _ = event_items(spark, folder)
    return items.agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("item").alias("n_distinct"), F.max("item").alias("largest")
    )
