"""Stored tables stay equal to a single full pass when jobs are rerun."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pointmine.plans import items, points, runs, streams
from pointmine.sources.points import rejected_point_lines
from pointmine.sources.tables import read_table
from tests.compare import assert_same


def rows(df):
    return df.toPandas()


def test_item_ingest_rerun_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="item-store-")
    first = rows(streams.item_ingest(spark, sf0001, out_dir=root))
    second = rows(streams.item_ingest(spark, sf0001, out_dir=root))
    assert_same(second, first)
    assert len(first) == streams.read_item_stream(spark, sf0001).count()


def halves(spark, folder):
    """item_lines in two parts that share days, sessions and some rows."""
    lines = read_table(spark, folder, "item_lines")
    part = F.pmod(F.xxhash64("session_id", "batch_time"), F.lit(10))
    return lines.where(part < 6), lines.where(part > 4)


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0)])
def test_item_ingest_merges_different_and_overlapping_inputs(spark, sf0001, tmp_path, order):
    parts = halves(spark, sf0001)
    for i in order:
        parts[i].write.mode("overwrite").parquet(f"{tmp_path}/{i}/item_lines.parquet")
        got = streams.item_ingest(spark, f"{tmp_path}/{i}", out_dir=f"{tmp_path}/store")
    assert_same(rows(got), rows(items.items(spark, sf0001).select("session_id", "seq", "item", "batch_time")))


STREAMS = {
    "stream_frequent_items": {"n": 300},
    "stream_reservoir": {"n": 300},
    "stream_sticky": {"n": 300, "epsilon": 0.06},
    "stream_distinct_items": {},
    "stream_batch_sizes": {"threshold": 200},
    "stream_distinct_summary": {"threshold": 200},
    "read_item_stream": {},
}


@pytest.mark.parametrize("name", list(STREAMS))
def test_stream_jobs_go_on_where_they_stopped(spark, sf0001, tmp_path, name):
    query, options = getattr(streams, name), STREAMS[name]
    lines = read_table(spark, sf0001, "item_lines").where("session_id % 3 = 0").persist()
    cut = lines.agg(F.percentile_approx("batch_time", F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    late = F.pmod(F.xxhash64("session_id", "batch_time"), F.lit(12)) == 0
    first = lines.where((F.col("batch_time") < F.lit(cut[0])) & ~late)
    second = lines.where(F.col("batch_time").between(F.lit(cut[0]), F.lit(cut[1])) & ~late)
    third = lines.where((F.col("batch_time") > F.lit(cut[1])) | late).unionByName(second.limit(50))  # late and replayed batches
    for part in (first, second, third):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/item_lines.parquet")
        got = query(spark, str(tmp_path), out_dir=f"{tmp_path}/state", **options)
    assert_same(rows(got), rows(query(spark, str(tmp_path), **options)))


def test_distinct_items_are_only_added(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "item_lines")
    cut = lines.agg(F.percentile_approx("batch_time", F.lit(0.5))).first()[0]
    for part in (lines.where(F.col("batch_time") < F.lit(cut)), lines.where(F.col("batch_time") >= F.lit(cut))):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/item_lines.parquet")
        got = streams.stream_distinct_items(spark, str(tmp_path), out_dir=f"{tmp_path}/state")
    assert spark.read.parquet(f"{tmp_path}/state/state/distinct").count() == got.count()


def test_distinct_job_writes_its_ledger(spark, sf0001, tmp_path):
    summary = streams.stream_distinct_job(spark, sf0001, out_dir=str(tmp_path)).toPandas()
    ledger = spark.read.parquet(f"{tmp_path}/ledger").toPandas()
    assert ledger.groupby(["run_id", "session_id"])["size"].sum().tolist() == summary.sort_values(["run_id", "session_id"]).n_processed.tolist()
