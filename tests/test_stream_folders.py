"""Stream jobs that share a folder, change their parameters or get no valid line."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pointmine.plans import runs, streams
from pointmine.session import work_dir
from pointmine.sources.tables import SCHEMAS, read_table
from pointmine.streaming import items as landing
from pointmine.streaming.items import ItemStreamJob


@pytest.fixture(scope="module")
def halves(spark, sf0001):
    """A folder of item lines, and a function that adds the second half of them."""
    lines = read_table(spark, sf0001, "item_lines").persist()
    folder = work_dir(spark, "halves")
    early = "received_at < TIMESTAMP '2026-02-16'"
    lines.where(early).write.parquet(f"{folder}/item_lines.parquet")
    return folder, lambda: lines.where(f"NOT ({early})").write.mode("append").parquet(f"{folder}/item_lines.parquet")


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_job_goes_on_where_another_one_stopped(spark, sf0001, halves):
    folder, add = halves
    out = work_dir(spark, "shared")
    streams.read_item_stream(spark, folder, out).count()
    streams.stream_distinct_items(spark, folder, out).count()
    few = rows(streams.stream_frequent_items(spark, folder, 300, out_dir=out))
    add()
    assert rows(streams.stream_frequent_items(spark, folder, out_dir=out)) == rows(streams.stream_frequent_items(spark, sf0001))
    assert rows(streams.stream_frequent_items(spark, folder, 300, out_dir=out)) == rows(streams.stream_frequent_items(spark, sf0001, 300)) != few
    assert rows(streams.stream_distinct_items(spark, folder, out)) == rows(streams.stream_distinct_items(spark, sf0001))


JOBS = [
    streams.stream_frequent_items, streams.stream_reservoir, streams.stream_sticky, streams.stream_distinct_items,
    streams.stream_batch_sizes, streams.stream_distinct_summary, streams.read_item_stream, streams.item_ingest,
]


@pytest.mark.parametrize("line", [None, "no number"])
def test_nothing_valid_gives_no_rows(spark, sf0001, line):
    folder = work_dir(spark, "invalid")
    some = read_table(spark, sf0001, "item_lines").limit(5 if line else 0).toPandas()
    some["line"] = line
    spark.createDataFrame(some, SCHEMAS["item_lines"]).coalesce(1).write.parquet(f"{folder}/item_lines.parquet")
    for job in JOBS:
        out = work_dir(spark, "invalid")
        assert job(spark, folder, out_dir=out).count() == 0
        assert job(spark, folder, out_dir=out).count() == 0


def test_lines_behind_the_threshold_are_not_landed(spark):
    """Made-up sessions: 1 may have 5 items, 2 has no limit."""
    def lines(*batches):
        return spark.createDataFrame(
            [(session, datetime(2026, 1, 1, hour), pos, text) for session, hour, texts in batches for pos, text in enumerate(texts)],
            "session_id BIGINT, batch_time TIMESTAMP, pos INT, line STRING",
        )

    def landed():
        return sorted((r[0], r[1].hour, r[2]) for r in job.landed_lines().groupBy("session_id", "batch_time").count().collect())

    limits = spark.createDataFrame([(1, 5)], "session_id BIGINT, most_items BIGINT")
    job = ItemStreamJob(spark, work_dir(spark, "limits"), limits=limits)
    job.process(lines((1, 5, ["1", "x", "2"]), (2, 5, ["1"] * 7)), 0)
    assert landed() == [(1, 5, 3), (2, 5, 7)]
    for _ in range(2):  # the second time as after a failure
        job.process(lines((1, 6, ["3", "4"]), (1, 8, ["5", "6"]), (1, 9, ["7", "y"]), (2, 9, ["8"])), 1)
        assert landed() == [(1, 5, 3), (1, 6, 2), (1, 8, 2), (2, 5, 7), (2, 9, 1)]
    job.process(lines((1, 10, ["9"]), (1, 4, ["1", "2"]), (2, 10, ["1"])), 2)
    assert landed() == [(1, 4, 2), (1, 5, 3), (1, 6, 2), (1, 8, 2), (2, 5, 7), (2, 9, 1), (2, 10, 1)]
    job.process(lines((1, 7, ["1"]), (1, 3, ["1"])), 3)  # the late items ended the session at 6
    assert landed()[:3] == [(1, 3, 1), (1, 4, 2), (1, 5, 3)] and (1, 7, 1) not in landed()


def test_a_higher_threshold_reads_the_lines_left_out_before(spark, sf0001):
    folder, out = work_dir(spark, "runs"), work_dir(spark, "runs_out")
    for name in ("item_lines", "item_sessions"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    known = read_table(spark, sf0001, "run_params")
    for threshold in (50, 400):
        some = known.where("job = 'distinct'").withColumn("threshold", F.lit(threshold).cast(known.schema["threshold"].dataType))
        some.write.mode("overwrite").parquet(f"{folder}/run_params.parquet")
        got = rows(streams.stream_distinct_job(spark, folder, out))
    items, ledger = runs.distinct_run_ledger(spark, folder, None)
    assert got == rows(runs.distinct_run_summary(items, ledger)) and got


def test_a_backlog_takes_few_steps_and_files(spark, sf0001, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(landing, "FILES_PER_DAY", 2)
    folder, out = work_dir(spark, "backlog"), work_dir(spark, "backlog_out")
    read_table(spark, sf0001, "item_lines").repartition(12).write.parquet(f"{folder}/item_lines.parquet")
    assert rows(streams.read_item_stream(spark, folder, out)) == rows(streams.read_item_stream(spark, sf0001))
    landed = spark.read.parquet(f"{out}/lines")
    steps = landed.select("day", "batch_id").distinct().count()
    assert landed.select("batch_id").distinct().count() <= landing.MOST_STEPS
    assert len(landed.inputFiles()) <= 2 * steps
