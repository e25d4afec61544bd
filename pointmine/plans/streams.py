"""Stream jobs over item lines: each runs the landing stream over the table's
files (trigger availableNow) and returns the state it keeps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmine.functions.seeded import seeded_uniform
from pointmine.operators.groups import attach
from pointmine.operators.ranking import first_k
from pointmine.session import work_dir
from pointmine.sources.tables import read_table
from pointmine.streaming import items as ST
from pointmine.streaming.items import ItemStreamJob, State

DECLARED_N = 100000
SESSION_ITEM = ["session_id", "item"]


def _run(spark: SparkSession, folder: str, name: str, states=None, root: str | None = None, limits: DataFrame | None = None) -> ItemStreamJob:
    """Reads what is new in the folder since the last run with the same root."""
    job = ItemStreamJob(spark, root or work_dir(spark, name), states, limits)
    job.run(ST.read_item_stream(spark, folder))
    return job


def _with(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows kept so far and new ones, in the columns of the new ones."""
    return new if old is None else old.select(*new.columns).unionByName(new)


def counts_state(n: int, phi: float) -> State:
    """Exact counts of the first n items of each session."""

    def update(items: DataFrame, old: DataFrame | None) -> DataFrame:
        new = items.where(F.col("seq") < F.lit(int(n))).select(*SESSION_ITEM, F.lit(1).cast("long").alias("count"))
        counts = _with(old, new).groupBy(*SESSION_ITEM).agg(F.sum("count").alias("count"))
        return counts.withColumn("is_frequent", F.col("count") >= F.lit(float(phi) * float(n)))

    return State(update, params=(n, phi))


def reservoir_state(n: int, phi: float, seed: int) -> State:
    """The ceil(1/phi) positions with the smallest seeded numbers among the first n."""
    m = int(math.ceil(1.0 / phi))

    def update(items: DataFrame, old: DataFrame | None) -> DataFrame:
        rows = _with(old, items.where(F.col("seq") < F.lit(int(n))).select("session_id", "seq", "item"))
        rows = rows.withColumn("u", seeded_uniform(seed, "reservoir", F.col("seq")))
        return first_k(rows, ["session_id"], ["u", "seq"], m).select("session_id", "seq", "item")

    return State(update, params=(n, phi, seed))


def sticky_state(n: int, phi: float, epsilon: float, delta: float, seed: int) -> State:
    """Admitted items with their count since admission, over the first n items."""
    r = math.ceil((1.0 / epsilon) * math.log(1.0 / (delta * phi)))
    rate = r / float(n)
    bar = (phi - epsilon) * float(n)

    def update(items: DataFrame, old: DataFrame | None) -> DataFrame:
        prefix = items.where(F.col("seq") < F.lit(int(n))).select(*SESSION_ITEM, "seq")
        drawn = prefix.where(seeded_uniform(seed, "sticky", F.col("seq")) <= F.lit(rate))
        tracked = _with(old, drawn.select(*SESSION_ITEM, F.col("seq").alias("first_seq"), F.lit(0).cast("long").alias("est_count")))
        tracked = tracked.groupBy(*SESSION_ITEM).agg(F.min("first_seq").alias("first_seq"), F.sum("est_count").alias("est_count"))
        # Items are counted by themselves first: a very frequent one is then a row per task and session.
        seen = attach(prefix, tracked.drop("est_count"), SESSION_ITEM, tracked.count()).where(F.col("seq") >= F.col("first_seq"))
        counted = tracked.unionByName(seen.select(*SESSION_ITEM, "first_seq", F.lit(1).cast("long").alias("est_count")))
        return (
            counted.groupBy(*SESSION_ITEM, "first_seq")
            .agg(F.sum("est_count").alias("est_count"))
            .withColumn("reported", F.col("est_count") >= F.lit(bar))
        )

    return State(update, params=(n, phi, epsilon, delta, seed))


def _first_seen(items: DataFrame, old: DataFrame | None) -> DataFrame:
    new = items.groupBy(*SESSION_ITEM).agg(F.min("seq").alias("first_seq"))
    return new if old is None else new.join(old, SESSION_ITEM, "left_anti")


DISTINCT = State(_first_seen, grows=True)


def ledger_state(threshold: int) -> State:
    """Batch ledger: size, running total and whether the batch is accepted
    before the threshold (the crossing batch whole)."""

    def update(items: DataFrame, old: DataFrame | None) -> DataFrame:
        new = items.select("session_id", "batch_time", F.lit(1).cast("long").alias("size"), (F.col("seq") + 1).alias("total"))
        ledger = _with(old, new).groupBy("session_id", "batch_time").agg(F.sum("size").alias("size"), F.max("total").alias("total"))
        return ledger.withColumn("accepted", (F.col("total") - F.col("size")) < F.lit(int(threshold)))

    return State(update, params=(threshold,))


def stream_batch_sizes(spark: SparkSession, folder: str, threshold: int = 10000, out_dir: str | None = None) -> DataFrame:
    """The batch ledger kept by the landing stream, keyed by batch, so a
    replayed batch is never counted twice."""
    job = _run(spark, folder, "stream_batch_sizes", {"ledger": ledger_state(threshold)}, out_dir)
    return job.state("ledger").select("session_id", "batch_time", "size", "total", "accepted")


def stream_distinct_summary(spark: SparkSession, folder: str, threshold: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Items processed, distinct items and the largest item over the accepted
    batches of each session, from the ledger kept by the landing stream."""
    job = _run(spark, folder, "stream_distinct_summary", {"ledger": ledger_state(threshold)}, out_dir)
    accepted = job.state("ledger").where("accepted").select("session_id", "batch_time")
    per_item = (
        job.items()
        .join(accepted, ["session_id", "batch_time"], "left_semi")
        .groupBy(*SESSION_ITEM)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return per_item.groupBy("session_id").agg(
        F.sum("c").cast("long").alias("n_processed"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest"),
    )


def read_item_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Landed, de-duplicated, parsed and numbered items of the stream.  With the
    out_dir of an earlier run, this and the other stream jobs go on from there; a
    job that keeps something new there first works through the landed lines."""
    job = _run(spark, folder, "read_item_stream", root=out_dir)
    return job.items().select("session_id", "seq", "item", "batch_time")


def stream_frequent_items(
    spark: SparkSession, folder: str, n: int = DECLARED_N, phi: float = 0.07, out_dir: str | None = None
) -> DataFrame:
    job = _run(spark, folder, "stream_frequent_items", {"counts": counts_state(n, phi)}, out_dir)
    return job.state("counts").select("session_id", "item", "count", "is_frequent")


def stream_reservoir(
    spark: SparkSession, folder: str, n: int = DECLARED_N, phi: float = 0.07, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    job = _run(spark, folder, "stream_reservoir", {"reservoir": reservoir_state(n, phi, seed)}, out_dir)
    return job.state("reservoir").select("session_id", "seq", "item")


def stream_sticky(
    spark: SparkSession,
    folder: str,
    n: int = DECLARED_N,
    phi: float = 0.07,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    job = _run(spark, folder, "stream_sticky", {"sticky": sticky_state(n, phi, epsilon, delta, seed)}, out_dir)
    return job.state("sticky").select("session_id", "item", "first_seq", "est_count", "reported")


def stream_distinct_items(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct items of each session.  A micro-batch adds only items that are
    new to it; after a late batch the session's items are written anew."""
    job = _run(spark, folder, "stream_distinct_items", {"distinct": DISTINCT}, out_dir)
    return job.state("distinct").select("session_id", "item", "first_seq")


def item_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands item_lines as one batch into the item store under out_dir and
    returns the stored items.  Landing is keyed by (session_id, batch_time,
    pos): running it again, or on overlapping input, adds nothing, and late
    batches renumber later positions."""
    job = ItemStreamJob(spark, out_dir or work_dir(spark, "item_ingest"))
    lines = read_table(spark, folder, "item_lines")
    landed = job.landed_lines()
    last = landed.agg(F.max("batch_id")).first()[0]
    job.process(lines, 0 if last is None else int(last) + 1)
    return job.items().select("session_id", "seq", "item", "batch_time")


def stream_frequent_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands the item stream (checkpointed, replay-safe), then evaluates every
    valid frequent run on every session of its stream over the first n landed
    items.  Rejected runs, the per-method report and the estimates are written
    under out_dir (by default a new folder of the checkpoint directory)."""
    from pointmine.plans import runs

    root = out_dir or work_dir(spark, "stream_frequent_job")
    job = _run(spark, folder, "stream_frequent_job", root=root)
    results = runs.frequent_run_results(spark, folder, job.items())
    runs.validate_runs(read_table(spark, folder, "run_params")).where(
        (F.col("job") == "frequent") & ~F.col("valid")
    ).select("run_id", "reason").write.mode("overwrite").parquet(f"{root}/rejected_runs")
    results.report().write.mode("overwrite").parquet(f"{root}/report")
    runs.frequent_run_table(results).write.mode("overwrite").parquet(f"{root}/estimates")
    return spark.read.parquet(f"{root}/estimates")


def stream_distinct_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per valid distinct run and session, accepts whole batches until the run's
    threshold and summarises them.  Once a session has reached the largest
    threshold among its runs, its further lines are not landed.  The ledger of
    accepted batches and the summary are written under out_dir; the landed lines
    are in a folder of their own for each set of thresholds, as higher ones need
    lines that were left out before."""
    from pointmine.plans import runs

    root = out_dir or work_dir(spark, "stream_distinct_job")
    limits, version = runs.distinct_run_limits(spark, folder)
    job = _run(spark, folder, "stream_distinct_job", root=f"{root}/landed-{version}", limits=limits)
    items, ledger = runs.distinct_run_ledger(spark, folder, job.items())
    ledger.write.mode("overwrite").parquet(f"{root}/ledger")
    runs.distinct_run_summary(items, spark.read.parquet(f"{root}/ledger")).write.mode("overwrite").parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")
