"""Frequent and distinct item queries over landed stream lines, per session
and per stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointmine.functions.parsing import INTEGER_PATTERN, strip_space_tab
from pointmine.operators import frequent as FR
from pointmine.operators.groups import attach
from pointmine.session import work_dir
from pointmine.sources import items as I
from pointmine.sources.tables import read_table

SESSION = ["session_id"]


@dataclass(frozen=True)
class FrequentParams:
    phi: float = 0.07
    epsilon: float = 0.02
    delta: float = 0.1
    seed: int = 42


def items(spark: SparkSession, folder: str) -> DataFrame:
    """session_id, seq, item, batch_time, pos of every valid line."""
    return I.session_items(read_table(spark, folder, "item_lines"))


def session_params(items_df: DataFrame, p: FrequentParams, n: int | None = None) -> DataFrame:
    """One row per session with n (the session's item count unless a declared
    n is given), the method parameters and the derived m, r and rate."""
    per = items_df.groupBy("session_id").agg(F.count(F.lit(1)).alias("count"))
    n_col = F.col("count") if n is None else F.lit(int(n))
    params = per.select(
        "session_id",
        n_col.cast("long").alias("n"),
        F.lit(float(p.phi)).alias("phi"),
        F.lit(float(p.epsilon)).alias("epsilon"),
        F.lit(float(p.delta)).alias("delta"),
        F.lit(int(p.seed)).cast("long").alias("seed"),
    )
    return FR.derive_params(params)


@dataclass
class FrequentResults:
    """All per-session results of the three methods, sharing one persisted
    item table and one parameter table."""

    items: DataFrame
    params: DataFrame
    n_groups: int
    keys: list
    max_m: int

    def counts(self) -> DataFrame:
        """Exact counts, computed once and kept: several results read them."""
        if getattr(self, "_counts", None) is None:
            self._counts = FR.item_counts(self.items, self.keys).persist()
        return self._counts

    def truth(self) -> DataFrame:
        return FR.frequent_items(self.counts(), self.params, self.keys, self.n_groups)

    def reservoir(self) -> DataFrame:
        return FR.reservoir_sample(self.items, self.params, self.keys, self.n_groups, self.max_m)

    def reservoir_items(self) -> DataFrame:
        return self.reservoir().select(*self.keys, "item").distinct()

    def sticky(self) -> DataFrame:
        return FR.sticky_counts(self.items, self.params, self.keys, self.n_groups)

    def sticky_items(self) -> DataFrame:
        return FR.sticky_frequent_items(self.sticky(), self.params, self.keys, self.n_groups)

    def labelled(self) -> DataFrame:
        est = self.reservoir_items().withColumn("method", F.lit("reservoir")).unionByName(
            self.sticky_items().select(*self.keys, "item").withColumn("method", F.lit("sticky"))
        )
        return FR.label_estimates(est, self.truth(), self.keys)

    def report(self) -> DataFrame:
        k = self.keys
        counts = self.counts()
        exact = counts.groupBy(*k).agg(F.count(F.lit(1)).alias("structure_size")).join(
            self.truth().groupBy(*k).agg(F.count(F.lit(1)).alias("n_reported")), k, "left"
        )
        res = self.params.select(*k, F.col("m").alias("structure_size")).join(
            self.reservoir_items().groupBy(*k).agg(F.count(F.lit(1)).alias("n_reported")), k, "left"
        )
        sticky = FR.with_params(self.sticky(), self.params, k, self.n_groups, ["n", "phi", "epsilon"])
        st = sticky.groupBy(*k).agg(
            F.count(F.lit(1)).alias("structure_size"), F.count(F.when(FR.sticky_reported(), 1)).alias("n_reported")
        )
        groups = self.params.select(*k)
        parts = []
        for name, df in (("exact", exact), ("reservoir", res), ("sticky", st)):
            parts.append(
                groups.join(df, k, "left").select(
                    *k,
                    F.lit(name).alias("method"),
                    F.coalesce("structure_size", F.lit(0)).cast("long").alias("structure_size"),
                    F.coalesce("n_reported", F.lit(0)).cast("long").alias("n_reported"),
                )
            )
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def session_results(spark: SparkSession, folder: str, p: FrequentParams, n: int | None = None) -> FrequentResults:
    # The numbered items are kept first, so the parameter count below
    # materialises them once for every later branch.
    it = items(spark, folder).select("session_id", "seq", "item").persist()
    params = session_params(it, p, n).persist()
    n_groups = params.count()
    if n is not None:
        it = FR.prefix(it, params, SESSION, n_groups).persist()
    max_m = int(params.agg(F.max("m")).first()[0] or 1)
    return FrequentResults(it, params, n_groups, SESSION, max_m)


def item_prefix(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    return items(spark, folder).where(F.col("seq") < F.lit(int(n))).select("session_id", "seq", "item")


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return FR.item_counts(I.valid_items(read_table(spark, folder, "item_lines")), SESSION).select("session_id", "item", "count")


def item_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = I.distinct_lines(read_table(spark, folder, "item_lines"))
    return lines.groupBy("session_id", "line").agg(F.count(F.lit(1)).alias("count"))


def frequent_items(spark: SparkSession, folder: str, phi: float = 0.07) -> DataFrame:
    counts = item_counts(spark, folder).persist()
    totals = counts.groupBy("session_id").agg(F.sum("count").alias("n")).persist()
    share = F.lit(float(phi)) * F.col("n").cast("double")
    return attach(counts, totals, SESSION, totals.count()).where(F.col("count") >= share).drop("n")


def reservoir_sample(spark: SparkSession, folder: str, phi: float = 0.07, seed: int = 42) -> DataFrame:
    r = session_results(spark, folder, FrequentParams(phi=phi, seed=seed))
    return r.reservoir().select("session_id", "seq", "item")


def reservoir_frequent_items(spark: SparkSession, folder: str, phi: float = 0.07, seed: int = 42) -> DataFrame:
    r = session_results(spark, folder, FrequentParams(phi=phi, seed=seed))
    return r.reservoir_items().select("session_id", "item")


def sticky_counts(spark: SparkSession, folder: str, p: FrequentParams = FrequentParams()) -> DataFrame:
    return session_results(spark, folder, p).sticky().select("session_id", "item", "first_seq", "est_count")


def sticky_frequent_items(spark: SparkSession, folder: str, p: FrequentParams = FrequentParams()) -> DataFrame:
    return session_results(spark, folder, p).sticky_items().select("session_id", "item", "first_seq", "est_count")


def label_estimates(spark: SparkSession, folder: str, p: FrequentParams = FrequentParams()) -> DataFrame:
    return session_results(spark, folder, p).labelled().select("session_id", "method", "item", "sign")


def frequent_items_report(spark: SparkSession, folder: str, p: FrequentParams = FrequentParams()) -> DataFrame:
    return session_results(spark, folder, p).report()


def frequent_items_accuracy(spark: SparkSession, folder: str, p: FrequentParams = FrequentParams()) -> DataFrame:
    r = session_results(spark, folder, p)
    k = r.keys
    truth = r.truth().select(*k, "item", F.lit(True).alias("t"))
    est = r.reservoir_items().withColumn("method", F.lit("reservoir")).unionByName(
        r.sticky_items().select(*k, "item").withColumn("method", F.lit("sticky"))
    )
    methods = r.params.select(*k).withColumn("method", F.explode(F.array(F.lit("reservoir"), F.lit("sticky"))))
    # Every (group, method) pairs with every true item, so misses are visible.
    truth_m = truth.join(methods, k)
    both = est.withColumn("e", F.lit(True)).join(truth_m, [*k, "method", "item"], "full")
    per = both.groupBy(*k, "method").agg(
        F.count(F.when(F.col("t"), 1)).alias("n_true"),
        F.count(F.when(F.col("e"), 1)).alias("n_reported"),
        F.count(F.when(F.col("t") & F.col("e"), 1)).alias("n_hit"),
        F.count(F.when(F.col("e") & F.col("t").isNull(), 1)).alias("n_false"),
        F.count(F.when(F.col("t") & F.col("e").isNull(), 1)).alias("n_missed"),
    )
    return methods.join(per, [*k, "method"], "left").select(
        *k,
        "method",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_true", "n_reported", "n_hit", "n_false", "n_missed")],
    )


def _stream_items(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_table(spark, folder, "item_sessions").select("session_id", "stream_id")
    return I.valid_items(read_table(spark, folder, "item_lines")).join(sessions, "session_id")


def frequent_items_by_stream(spark: SparkSession, folder: str, phi: float = 0.07) -> DataFrame:
    it = _stream_items(spark, folder)
    counts = it.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("count"))
    # One row per stream; a stream may have tens of millions of distinct
    # items, so its total comes from an aggregate, not a window over them.
    totals = counts.groupBy("stream_id").agg(F.sum("count").alias("n")).persist()
    return (
        attach(counts, totals, ["stream_id"], totals.count())
        .where(F.col("count") >= F.lit(float(phi)) * F.col("n").cast("double"))
        .select("stream_id", "item", "count", (F.col("count") / F.col("n").cast("double")).alias("share"))
    )


def distinct_items_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts: a two-level aggregation (distinct items per
    stream, then count) that combines map side and never gathers a stream's
    values on one task."""
    it = _stream_items(spark, folder)
    per_item = it.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("c"))
    return per_item.groupBy("stream_id").agg(
        F.sum("c").cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest"),
    )


def stream_quality_report(spark: SparkSession, folder: str, late_seconds: int = 60) -> DataFrame:
    raw = read_table(spark, folder, "item_lines")
    sessions = read_table(spark, folder, "item_sessions").select("session_id", "stream_id")
    rows = raw.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    lines = I.distinct_lines(raw)
    valid = strip_space_tab(F.col("line")).rlike(INTEGER_PATTERN) & strip_space_tab(F.col("line")).try_cast(
        "bigint"
    ).isNotNull()
    per_line = lines.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count(F.when(valid, 1)).alias("n_items"),
    )
    late = F.col("received_at") > F.col("batch_time") + F.expr(f"INTERVAL {int(late_seconds)} SECONDS")
    batches = (
        raw.groupBy("session_id", "batch_time")
        .agg(F.max(late.cast("int")).alias("late"))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n_batches"), F.sum("late").cast("long").alias("n_late"))
    )
    return (
        rows.join(per_line, "session_id")
        .join(batches, "session_id")
        .join(sessions, "session_id", "left")
        .select(
            "session_id",
            "stream_id",
            "n_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_replayed"),
            (F.col("n_distinct_rows") - F.col("n_items")).alias("n_rejected"),
            "n_items",
            "n_batches",
            "first_batch",
            "last_batch",
            "n_late",
        )
    )


def session_change_report(spark: SparkSession, folder: str, phi: float = 0.07, out_dir: str | None = None) -> DataFrame:
    """How the items of each session differ from earlier sessions of its stream:
    values never seen before, and frequent items that entered or left since the
    session just before.  The items that entered or left are written to
    out_dir/changes.

    Sessions of a stream are ordered by (started_at, session_id); those without a
    valid item are left out."""
    counts = FR.item_counts(I.valid_items(read_table(spark, folder, "item_lines")), SESSION).persist()
    totals = counts.groupBy("session_id").agg(F.sum("count").alias("n_items"), F.count(F.lit(1)).alias("n_distinct"))
    sessions = read_table(spark, folder, "item_sessions").select("session_id", "stream_id", "started_at").join(totals, "session_id")
    order = Window.partitionBy("stream_id").orderBy("started_at", "session_id")  # one row per session
    sessions = sessions.withColumn("place", F.row_number().over(order)).drop("started_at").persist()
    n_sessions = sessions.count()
    placed = attach(counts, sessions.select("session_id", "stream_id", "place", "n_items"), SESSION, n_sessions)
    new = placed.groupBy("stream_id", "item").agg(F.min("place").alias("place")).groupBy("stream_id", "place").agg(F.count(F.lit(1)).alias("n_new"))

    frequent = placed.where(F.col("count") >= F.lit(float(phi)) * F.col("n_items").cast("double")).select("stream_id", "place", "item").persist()
    after = frequent.select("stream_id", (F.col("place") + 1).alias("place"), "item")
    both = frequent.withColumn("now", F.lit(1)).unionByName(after.withColumn("now", F.lit(0)))
    kept = both.groupBy("stream_id", "place", "item").agg(F.max("now").alias("now"), F.min("now").alias("new"))
    changes = kept.withColumn("entered", F.col("new") == 1).withColumn("left", F.col("now") == 0)
    changes = changes.join(sessions.select("session_id", "stream_id", "place"), ["stream_id", "place"]).persist()
    root = out_dir or work_dir(spark, "session_change_report")
    changes.where("entered OR left").select("session_id", "item", "entered").write.mode("overwrite").parquet(f"{root}/changes")
    per = changes.groupBy("session_id").agg(
        F.sum("now").alias("n_frequent"), F.count_if("entered").alias("n_entered"), F.count_if("left").alias("n_left")
    )
    out = sessions.join(new, ["stream_id", "place"], "left").join(per, "session_id", "left")
    return out.select(
        "session_id",
        "stream_id",
        "n_items",
        "n_distinct",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_new", "n_frequent", "n_entered", "n_left")],
    )
