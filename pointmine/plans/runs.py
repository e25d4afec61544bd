"""Jobs driven by submitted parameter rows (run_params).

Every run is validated first; rejected runs still get a report row, with a
reason, and never stop the job.  Valid runs become groups: the points of a
run's set (or the items of a run's stream) are attached to the run row, which
carries the run's parameters as columns, and all runs are computed together
by the same operators.  The run table is small and its row count is known, so
attaching broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointmine.functions.times import utc_day
from pointmine.operators import frequent as FR
from pointmine.operators import outliers as O
from pointmine.operators.arrivals import alerts, still_alerts
from pointmine.operators.groups import attach
from pointmine.operators.ranking import first_k
from pointmine.operators.regions import dense_regions
from pointmine.plans.kcenter import assign_points, coreset_centers, grid_counts_at
from pointmine.plans.points import point_neighbors
from pointmine.sources import items as I
from pointmine.sources import points as SP
from pointmine.session import checkpoint_dir, exists, work_dir
from pointmine.sources.points import usable_points
from pointmine.sources.tables import read_table


def _rule(ok: Column, text: str) -> Column:
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(text))


def _reasons(job: Column) -> Column:
    c = F.col
    outliers = [
        _rule(c("set_id").isNotNull(), "set_id is missing"),
        _rule(c("d") > 0, "d must be positive"),
        _rule(c("m") >= 0, "m must be at least 0"),
        _rule(c("k") >= 1, "k must be at least 1"),
        _rule(c("l") >= 1, "l must be at least 1"),
    ]
    kcenter = outliers[:1] + outliers[2:]
    frequent = [
        _rule(c("stream_id").isNotNull(), "stream_id is missing"),
        _rule(c("n") >= 1, "n must be at least 1"),
        _rule((c("epsilon") > 0) & (c("epsilon") < c("phi")) & (c("phi") <= 1), "need 0 < epsilon < phi <= 1"),
        _rule((c("delta") > 0) & (c("delta") < 1), "need 0 < delta < 1"),
        _rule(c("seed").isNotNull(), "seed is missing"),
    ]
    distinct = [
        _rule(c("stream_id").isNotNull(), "stream_id is missing"),
        _rule(c("threshold") >= 1, "threshold must be at least 1"),
    ]
    text = (
        F.when(job == "outliers", F.concat_ws("; ", *outliers))
        .when(job == "kcenter", F.concat_ws("; ", *kcenter))
        .when(job == "frequent", F.concat_ws("; ", *frequent))
        .when(job == "distinct", F.concat_ws("; ", *distinct))
        .otherwise(F.concat(F.lit("unknown job "), F.coalesce(job, F.lit("null"))))
    )
    return F.when(text != "", text)


def validate_runs(run_params: DataFrame) -> DataFrame:
    """run_params plus valid and reason (null for valid rows)."""
    return run_params.withColumn("reason", _reasons(F.col("job"))).withColumn("valid", F.col("reason").isNull())


def run_params_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validate_runs(read_table(spark, folder, "run_params")).select("run_id", "job", "valid", "reason")


def _runs(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame, int]:
    """All runs of a job with their validation, and the valid ones, persisted."""
    all_runs = validate_runs(read_table(spark, folder, "run_params")).where(F.col("job") == job).persist()
    valid = all_runs.where("valid").persist()
    return all_runs, valid, valid.count()


def _max(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 1


def _run_points(spark: SparkSession, folder: str, valid: DataFrame, n_runs: int, cols: list[str]) -> DataFrame:
    pts = usable_points(read_table(spark, folder, "points")).select("point_id", "set_id", "x", "y")
    return attach(pts, valid.select("run_id", "set_id", *cols), ["set_id"], n_runs)


# ---------------------------------------------------------------------------
# Outlier runs
# ---------------------------------------------------------------------------


class OutlierRuns:
    """Cells and exact outliers of all valid outlier runs.

    Runs that share a set and a radius share the work: neighbours are counted
    once, up to the largest limit among them, and each run then applies its own."""

    def __init__(self, points: DataFrame, valid: DataFrame):
        self.runs = valid.select("run_id", "set_id", "d", "m", "k").persist()
        self.n_runs = self.runs.count()
        problems = valid.groupBy("set_id", "d").agg(F.max("m").alias("most")).persist()
        self.keys = ["set_id", "d", "most"]
        self.points = attach(points, problems, ["set_id"], problems.count())

    def _per_run(self, rows: DataFrame) -> DataFrame:
        return attach(rows.drop("most"), self.runs, ["set_id", "d"], self.n_runs)

    def labelled(self) -> DataFrame:
        """Cells of every run with its label."""
        cells = O.cell_neighborhoods(O.grid_cell_counts(self.points, self.keys), self.keys)
        return O.classify_cells(self._per_run(cells), F.col("m"))

    def outliers(self) -> DataFrame:
        """Exact outliers of every run."""
        return self._per_run(point_neighbors(self.points, self.keys, F.col("most"))).where("neighbors <= m")


def _outlier_report(all_runs: DataFrame, valid: DataFrame, labelled: DataFrame, outliers: DataFrame) -> DataFrame:
    exact = outliers.groupBy("run_id").agg(F.count(F.lit(1)).alias("exact"))
    approx = O.approx_outlier_counts(labelled, ["run_id"])
    ok = (
        valid.select("run_id")
        .join(exact, "run_id", "left")
        .join(approx, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
            F.coalesce("exact", F.lit(0)).cast("long").alias("exact"),
            F.coalesce("sure", F.lit(0)).cast("long").alias("sure"),
            F.coalesce("uncertain", F.lit(0)).cast("long").alias("uncertain"),
        )
    )
    return all_runs.select("run_id", "set_id", "valid").join(ok, "run_id", "left").withColumn(
        "status", F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("rejected"))
    )


def _top_outliers(outliers: DataFrame, max_k: int, order: list) -> DataFrame:
    return first_k(outliers, ["run_id"], order, max_k, per_row_k=F.col("k"))


def _smallest_cells(labelled: DataFrame, max_k: int) -> DataFrame:
    return first_k(labelled, ["run_id"], ["size", "i", "j"], max_k, per_row_k=F.col("k"))


def _curated_points(spark: SparkSession, folder: str) -> DataFrame:
    return usable_points(read_table(spark, folder, "points")).select("point_id", "set_id", "x", "y")


def points_outlier_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Report per outliers run over the curated points; written to
    out_dir/report when out_dir is given."""
    out_dir = out_dir or work_dir(spark, "points_outlier_job")
    all_runs, valid, _ = _runs(spark, folder, "outliers")
    runs = OutlierRuns(_curated_points(spark, folder), valid)
    outliers = runs.outliers().persist()  # for the counts and the lists
    top = _top_outliers(outliers, _max(valid, "k"), ["neighbors", "point_id"])
    top_ids = top.groupBy("run_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "point_id"))), lambda e: e["point_id"]).alias("top_ids")
    )
    report = _outlier_report(all_runs, valid, runs.labelled(), outliers).join(top_ids, "run_id", "left").select(
        "run_id",
        "set_id",
        "status",
        "n_points",
        "exact",
        "sure",
        "uncertain",
        F.when(F.col("valid"), F.coalesce("top_ids", F.array().cast("array<bigint>"))).alias("top_ids"),
    )
    if out_dir is not None:
        report.write.mode("overwrite").parquet(f"{out_dir}/report")
        return spark.read.parquet(f"{out_dir}/report")
    return report


def run_top_outliers(spark: SparkSession, folder: str) -> DataFrame:
    _, valid, _ = _runs(spark, folder, "outliers")
    outliers = OutlierRuns(_curated_points(spark, folder), valid).outliers()
    return _top_outliers(outliers, _max(valid, "k"), ["neighbors", "point_id"]).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "point_id", "x", "y", "neighbors"
    )


def run_smallest_cells(spark: SparkSession, folder: str) -> DataFrame:
    _, valid, _ = _runs(spark, folder, "outliers")
    labelled = OutlierRuns(_curated_points(spark, folder), valid).labelled()
    return _smallest_cells(labelled, _max(valid, "k")).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "i", "j", "size", "n3", "n7", "label"
    )


# ---------------------------------------------------------------------------
# k-center runs
# ---------------------------------------------------------------------------


def _kcenter_parts(pts: DataFrame, valid: DataFrame, n_runs: int, ids: list[str]):
    sharded = pts.withColumn("shard", F.pmod(F.col(ids[0]), F.col("l")).cast("int"))
    centers, n = coreset_centers(sharded, ["run_id"], "k", None, ids)
    assigned = assign_points(pts, centers, ["run_id"], n)
    radii = assigned.groupBy("run_id").agg(F.sqrt(F.max("d2")).alias("radius")).persist()
    counts = grid_counts_at(pts.join(valid.select("run_id", "m"), "run_id"), radii, ["run_id"], "m", radii.count())
    return centers, assigned, counts


def _kcenter_report(all_runs: DataFrame, centers: DataFrame, counts: DataFrame) -> DataFrame:
    nc = centers.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("n_centers"))
    return (
        all_runs.select("run_id", "set_id", "valid")
        .join(nc, "run_id", "left")
        .join(counts, "run_id", "left")
        .withColumn("status", F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("rejected")))
    )


def points_kcenter_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Report per kcenter run over the curated points; with out_dir, the
    centers of every run and the report are written as tables."""
    out_dir = out_dir or work_dir(spark, "points_kcenter_job")
    all_runs, valid, n_runs = _runs(spark, folder, "kcenter")
    pts = _run_points(spark, folder, valid, n_runs, ["k", "l"])
    centers, _, counts = _kcenter_parts(pts, valid, n_runs, ["point_id"])
    report = _kcenter_report(all_runs, centers, counts).select(
        "run_id", "set_id", "status", "n_centers", "radius", "sure", "uncertain"
    )
    if out_dir is not None:
        centers.select("run_id", "rank", "point_id", "x", "y").write.mode("overwrite").parquet(f"{out_dir}/centers")
        report.write.mode("overwrite").parquet(f"{out_dir}/report")
        return spark.read.parquet(f"{out_dir}/report")
    return report


def run_kcenter_centers(spark: SparkSession, folder: str) -> DataFrame:
    _, valid, n_runs = _runs(spark, folder, "kcenter")
    pts = _run_points(spark, folder, valid, n_runs, ["k", "l"])
    centers, assigned, _ = _kcenter_parts(pts, valid, n_runs, ["point_id"])
    served = assigned.groupBy("run_id", F.col("center_rank").alias("rank")).agg(F.count(F.lit(1)).alias("served"))
    return centers.join(served, ["run_id", "rank"], "left").select(
        "run_id", "rank", "point_id", "x", "y", F.coalesce("served", F.lit(0)).cast("long").alias("served")
    )


def clean_kcenter_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The k-center radius of each set with and without its exact outliers, as
    far points otherwise use up centers.

    One row per pair of a valid outliers run and a valid kcenter run of the same
    set.  The removed points of each outliers run, and the centers of each pair,
    are written under out_dir."""
    root = out_dir or work_dir(spark, "clean_kcenter_job")
    _, outlier_runs, _ = _runs(spark, folder, "outliers")
    _, kcenter_runs, n_kcenter = _runs(spark, folder, "kcenter")
    points = _curated_points(spark, folder)
    OutlierRuns(points, outlier_runs).outliers().select("run_id", "point_id").write.mode("overwrite").parquet(f"{root}/removed")
    removed = spark.read.parquet(f"{root}/removed").withColumnRenamed("run_id", "outlier_run_id")

    pair = ["outlier_run_id", "kcenter_run_id"]
    wanted = kcenter_runs.select(F.col("run_id").alias("kcenter_run_id"), "set_id", "k", "l")
    pairs = outlier_runs.select(F.col("run_id").alias("outlier_run_id"), "set_id").join(wanted, "set_id").persist()
    left = attach(points, pairs, ["set_id"], pairs.count()).join(removed, ["outlier_run_id", "point_id"], "left_anti")
    left = left.withColumn("shard", F.pmod("point_id", "l").cast("int")).persist()
    centers, n_centers = coreset_centers(left, pair, "k", None, ["point_id"])
    centers.select(*pair, "rank", "point_id", "x", "y").write.mode("overwrite").parquet(f"{root}/centers")
    cleaned = assign_points(left, centers, pair, n_centers).groupBy(*pair).agg(F.sqrt(F.max("d2")).alias("radius"))

    everything = _run_points(spark, folder, kcenter_runs, n_kcenter, ["k", "l"])
    _, _, counts = _kcenter_parts(everything, kcenter_runs, n_kcenter, ["point_id"])
    sizes = points.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_points"))
    zero = F.lit(0).cast("long")
    return (
        pairs.join(sizes, "set_id", "left")
        .join(removed.groupBy("outlier_run_id").agg(F.count(F.lit(1)).alias("n_removed")), "outlier_run_id", "left")
        .join(centers.groupBy(*pair).agg(F.count(F.lit(1)).cast("int").alias("n_centers")), pair, "left")
        .join(counts.select(F.col("run_id").alias("kcenter_run_id"), F.col("radius").alias("radius_all")), "kcenter_run_id", "left")
        .join(cleaned, pair, "left")
        .select(
            *pair,
            "set_id",
            F.coalesce("n_points", zero).alias("n_points"),
            F.coalesce("n_removed", zero).alias("n_removed"),
            F.coalesce("n_centers", F.lit(0)).alias("n_centers"),
            "radius_all",
            "radius",
        )
    )


# ---------------------------------------------------------------------------
# Jobs over raw point text
# ---------------------------------------------------------------------------


def numbered_text_points(point_lines: DataFrame) -> DataFrame:
    """Accepted text points with pid = 0, 1, ... per set in (file_name,
    line_no) order: a running offset over per-file counts plus the rank of the
    line within its file, so no set is ordered on one task."""
    pts = SP.read_points(point_lines)
    per_file = pts.groupBy("set_id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("set_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    in_file = Window.partitionBy("set_id", "file_name").orderBy("line_no")
    return pts.join(offsets, ["set_id", "file_name"]).withColumn(
        "pid", F.col("offset") + F.row_number().over(in_file) - F.lit(1)
    ).drop("offset")


def _text_run_points(spark: SparkSession, folder: str, valid: DataFrame, n_runs: int, cols: list[str]) -> DataFrame:
    pts = numbered_text_points(read_table(spark, folder, "point_lines"))
    return attach(pts, valid.select("run_id", "set_id", *cols), ["set_id"], n_runs)


def text_outlier_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Outlier report per run over raw point text.  With out_dir it also
    writes the quarantine of rejected lines, the first k outliers by
    (neighbours, file_name, line_no) and the k smallest cells of every run."""
    out_dir = out_dir or work_dir(spark, "text_outlier_job")
    all_runs, valid, _ = _runs(spark, folder, "outliers")
    runs = OutlierRuns(SP.read_points(read_table(spark, folder, "point_lines")), valid)
    labelled, outliers = runs.labelled().persist(), runs.outliers().persist()
    report = _outlier_report(all_runs, valid, labelled, outliers).select(
        "run_id", "set_id", "status", "n_points", "exact", "sure", "uncertain"
    )
    if out_dir is not None:
        SP.rejected_point_lines(read_table(spark, folder, "point_lines")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
        max_k = _max(valid, "k")
        _top_outliers(outliers, max_k, ["neighbors", "file_name", "line_no"]).select(
            "run_id", "rank", "file_name", "line_no", "x", "y", "neighbors"
        ).write.mode("overwrite").parquet(f"{out_dir}/top_outliers")
        _smallest_cells(labelled, max_k).select("run_id", "rank", "i", "j", "size").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/smallest_cells")
        report.write.mode("overwrite").parquet(f"{out_dir}/report")
        return spark.read.parquet(f"{out_dir}/report")
    return report


def text_kcenter_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clustering report per run over raw point text.  The quarantine of
    rejected lines, the centers of every run and the report are written under
    out_dir."""
    out_dir = out_dir or work_dir(spark, "text_kcenter_job")
    all_runs, valid, n_runs = _runs(spark, folder, "kcenter")
    # Parsed and numbered once; traversal, assignment and grid all read it.
    pts = _text_run_points(spark, folder, valid, n_runs, ["k", "l"]).persist()
    centers, _, counts = _kcenter_parts(pts.select("run_id", "pid", "x", "y", "k", "l"), valid, n_runs, ["pid"])
    n_points = pts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_points"))
    report = (
        _kcenter_report(all_runs, centers, counts)
        .join(n_points, "run_id", "left")
        .select(
            "run_id",
            "set_id",
            "status",
            F.when(F.col("valid"), F.coalesce("n_points", F.lit(0))).cast("long").alias("n_points"),
            "n_centers",
            "radius",
            "sure",
            "uncertain",
        )
    )
    if out_dir is not None:
        SP.rejected_point_lines(read_table(spark, folder, "point_lines")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
        centers.select("run_id", "rank", "pid", "x", "y").write.mode("overwrite").parquet(f"{out_dir}/centers")
        report.write.mode("overwrite").parquet(f"{out_dir}/report")
        return spark.read.parquet(f"{out_dir}/report")
    return report


# ---------------------------------------------------------------------------
# Frequent and distinct item runs
# ---------------------------------------------------------------------------


def _run_items(
    spark: SparkSession, folder: str, valid: DataFrame, n_runs: int, items: DataFrame | None = None
) -> DataFrame:
    """Items of every session of every run's stream.  items defaults to the
    numbered items of the item_lines table; a stream job passes its landed
    items instead."""
    sessions = read_table(spark, folder, "item_sessions").select("session_id", "stream_id")
    if items is None:
        items = I.session_items(read_table(spark, folder, "item_lines"))
    items = items.join(sessions, "session_id")
    return attach(items, valid.select("run_id", "stream_id"), ["stream_id"], n_runs)


def frequent_run_results(spark: SparkSession, folder: str, items: DataFrame | None = None):
    """Results of every valid frequent run on every session of its stream,
    over the session's items with seq < the run's n."""
    from pointmine.plans.items import FrequentResults

    _, valid, n_runs = _runs(spark, folder, "frequent")
    keys = ["run_id", "session_id"]
    items = _run_items(spark, folder, valid, n_runs, items).persist()
    groups = items.select(*keys).distinct()
    params = FR.derive_params(
        groups.join(valid.select("run_id", "n", "phi", "epsilon", "delta", "seed"), "run_id")
    ).persist()
    n_groups = params.count()
    prefix = FR.prefix(items.select(*keys, "seq", "item"), params, keys, n_groups).persist()
    return FrequentResults(prefix, params, n_groups, keys, _max(params, "m"))


def stream_frequent_run_report(spark: SparkSession, folder: str) -> DataFrame:
    r = frequent_run_results(spark, folder)
    k = r.keys
    report = r.report()
    truth = r.truth().select(*k, "item")
    res_true = r.reservoir_items().join(truth, [*k, "item"]).groupBy(*k).agg(F.count(F.lit(1)).alias("t"))
    sticky_true = r.sticky_items().join(truth, [*k, "item"]).groupBy(*k).agg(F.count(F.lit(1)).alias("t"))
    trues = (
        truth.groupBy(*k).agg(F.count(F.lit(1)).alias("t")).withColumn("method", F.lit("exact"))
        .unionByName(res_true.withColumn("method", F.lit("reservoir")))
        .unionByName(sticky_true.withColumn("method", F.lit("sticky")))
    )
    return report.join(trues, [*k, "method"], "left").select(
        *k, "method", "structure_size", "n_reported", F.coalesce("t", F.lit(0)).cast("long").alias("n_true_reported")
    )


def frequent_run_table(r) -> DataFrame:
    """run_id, session_id, method, item, sign of the results of all frequent runs."""
    exact = r.truth().select(*r.keys, "item", F.lit("exact").alias("method"), F.lit("+").alias("sign"))
    return exact.unionByName(r.labelled().select(*r.keys, "item", "method", "sign")).select(
        "run_id", "session_id", "method", "item", "sign"
    )


def distinct_run_limits(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The largest threshold among the valid distinct runs of each session
    (session_id, most_items), and a text that changes with the thresholds."""
    _, valid, _ = _runs(spark, folder, "distinct")
    most = valid.groupBy("stream_id").agg(F.max("threshold").cast("long").alias("most_items")).persist()
    version = most.agg(F.coalesce(F.expr("bit_xor(xxhash64(stream_id, most_items))"), F.lit(0))).first()[0]
    sessions = read_table(spark, folder, "item_sessions").select("session_id", "stream_id").distinct()
    limits = sessions.join(most, "stream_id").groupBy("session_id").agg(F.max("most_items").alias("most_items"))
    return limits.persist(), f"{version % 2**64:016x}"


def distinct_run_ledger(spark: SparkSession, folder: str, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For the valid distinct runs: the items of every session of their stream,
    and the batches (run_id, session_id, batch_time, size, total) that each run
    accepts before its threshold."""
    _, valid, n_runs = _runs(spark, folder, "distinct")
    items = _run_items(spark, folder, valid, n_runs, items)
    keys = ["run_id", "session_id"]
    sizes = items.groupBy(*keys, "batch_time").agg(F.count(F.lit(1)).alias("size"))
    ledger = attach(I.running_totals(sizes, keys), valid.select("run_id", "threshold"), ["run_id"], n_runs)
    return items, ledger.where((F.col("total") - F.col("size")) < F.col("threshold")).drop("threshold")


def distinct_run_summary(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run and session: accepted batches and the distinct items they hold."""
    keys = ["run_id", "session_id"]
    accepted = items.join(ledger.select(*keys, "batch_time"), [*keys, "batch_time"], "left_semi")
    per_item = accepted.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("c"))
    summary = per_item.groupBy(*keys).agg(
        F.sum("c").cast("long").alias("n_processed"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest"),
    )
    n_batches = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_batches"))
    return summary.join(n_batches, keys).select("run_id", "session_id", "n_batches", "n_processed", "n_distinct", "largest")


# ---------------------------------------------------------------------------
# Dense regions
# ---------------------------------------------------------------------------


def dense_regions_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per valid outliers run, the connected regions of its points that are not
    exact outliers.  The region of every such point is written to
    out_dir/points, the regions to out_dir/regions."""
    out_dir = out_dir or work_dir(spark, "dense_regions_job")
    _, valid, n_runs = _runs(spark, folder, "outliers")
    outliers = OutlierRuns(_curated_points(spark, folder), valid).outliers().select("run_id", "point_id")
    dense = _run_points(spark, folder, valid, n_runs, ["d"]).join(outliers, ["run_id", "point_id"], "left_anti")
    members, regions = dense_regions(dense.select("run_id", "d", "point_id", "x", "y"), ["run_id", "d"])
    members.select("run_id", "point_id", "region").write.mode("overwrite").parquet(f"{out_dir}/points")
    regions.drop("d").write.mode("overwrite").parquet(f"{out_dir}/regions")
    return spark.read.parquet(f"{out_dir}/regions")


# ---------------------------------------------------------------------------
# Points that arrive day by day
# ---------------------------------------------------------------------------


def daily_outlier_alerts(spark: SparkSession, folder: str, out_dir: str | None = None, first_day: str | None = None) -> DataFrame:
    """Per valid outliers run and day: new points, alerts (outliers among the
    points up to the end of their day) and the alerts that last so far.

    Alerts are written to out_dir/alerts, a partition for each day, with their
    neighbours at the end of it.  A later call with the same out_dir takes in the
    days from first_day (YYYY-MM-DD) on.  It replaces what was stored for these
    days, so a day can be repeated, and looks at earlier points only where new
    ones arrive: the alerts that lasted until then are kept in out_dir/lasting,
    and new points raise their counts."""
    out_dir = out_dir or work_dir(spark, "daily_outlier_alerts")
    _, valid, n_runs = _runs(spark, folder, "outliers")
    points = usable_points(read_table(spark, folder, "points")).select("point_id", "set_id", "x", "y", utc_day("added_at").alias("day"))
    points = attach(points, valid.select("run_id", "set_id", "d", "m"), ["set_id"], n_runs).drop("set_id").persist()
    checkpoint_dir(spark)
    keys = ["run_id", "d", "m"]
    start = F.lit(first_day or "0001-01-01").cast("date")
    new = points.where(F.col("day") >= start)
    last = new.agg(F.max("day")).first()[0]
    if last is not None:
        found = alerts(new, points, keys)
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out_dir}/alerts")
        stored = spark.read.parquet(f"{out_dir}/lasting").where(F.col("until") < start) if exists(spark, f"{out_dir}/lasting") else None
        latest = stored and stored.agg(F.max("until")).first()[0]
        since = F.col("day") > F.lit(latest) if latest else F.lit(True)
        found = spark.read.parquet(f"{out_dir}/alerts").where(since).withColumnRenamed("day", "arrived").drop("neighbors")
        lasting = alerts(found.withColumn("day", F.lit(last)), points, keys).drop("day")
        if latest:
            before = stored.where(F.col("until") == F.lit(latest)).drop("until")
            lasting = lasting.unionByName(still_alerts(before, points.where(since), keys))
        lasting = lasting.withColumn("until", F.lit(last)).checkpoint()
        lasting.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("until").parquet(f"{out_dir}/lasting")
        counts = [
            spark.read.parquet(f"{out_dir}/alerts").groupBy("run_id", "day").agg(F.count("*").alias("n_alerts")),
            lasting.groupBy("run_id", F.col("arrived").alias("day")).agg(F.count("*").alias("n_lasting")),
        ]
    else:
        counts = [spark.createDataFrame([], f"run_id bigint, day date, {name} bigint") for name in ("n_alerts", "n_lasting")]
    report = points.groupBy("run_id", "day").agg(F.count("*").alias("n_new"))
    for count in counts:
        report = report.join(count, ["run_id", "day"], "left")
    return report.select("run_id", "day", "n_new", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_alerts", "n_lasting")])
