"""Frequent and distinct items on four small batches, and the stream job's
independence from batch boundaries, restarts and replays."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pointmine.sources import items as I
from pointmine.plans.streams import DISTINCT
from pointmine.streaming.items import ItemStreamJob

BATCHES = [["1", "2", "1", "3"], ["1", "2", "4", "1"], ["2", "5", "1", "6"], ["7", "7"]]
T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def lines(spark, batches, session=11, extra=()):
    rows = []
    for b, batch in enumerate(batches):
        t = T0 + dt.timedelta(milliseconds=10 * b)
        for pos, line in enumerate(batch):
            rows.append((session, t, pos, line, t + dt.timedelta(milliseconds=5)))
    rows.extend(extra)
    return spark.createDataFrame(rows, "session_id BIGINT, batch_time TIMESTAMP, pos INT, line STRING, received_at TIMESTAMP")


def test_item_parsing_and_replays(spark):
    # Made-up odd lines: leading zeros, blanks, junk and a replayed row.
    odd = [["0042", " 7\t", "abc", "", "12.5", "+15", "-3", "99999999999999999999", "7 7"]]
    t = T0
    replay = [(11, t, 0, "0042", t)]
    items = I.session_items(lines(spark, odd, extra=replay)).orderBy("seq").collect()
    assert [(r.seq, r.item) for r in items] == [(0, 42), (1, 7), (2, 15), (3, -3)]


def write_batches(spark, root, batches_rows):
    """Writes each micro-batch as its own Parquet file, in landing order."""
    for k, df in enumerate(batches_rows):
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/part-{k:03d}")


def stream_items(spark, src, dst, states=None):
    job = ItemStreamJob(spark, dst, states)
    stream = spark.readStream.schema(
        "session_id BIGINT, batch_time TIMESTAMP, pos INT, line STRING, received_at TIMESTAMP"
    ).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    job.run(stream)
    return job


def test_stream_equals_table_for_any_split_with_late_and_replayed_batches(spark):
    full = lines(spark, BATCHES)
    want = sorted((r.seq, r.item) for r in I.session_items(full).collect())
    src = tempfile.mkdtemp(prefix="items-src-")
    # The third batch lands last (late), and the first is delivered twice.
    order = [0, 1, 3, 2, 0]
    parts = [lines(spark, [BATCHES[b]]).withColumn("batch_time", F.col("batch_time") + F.expr(f"INTERVAL {10 * b} MILLISECONDS")) for b in order]
    write_batches(spark, src, parts)
    job = stream_items(spark, src, tempfile.mkdtemp(prefix="items-dst-"), {"distinct": DISTINCT})
    got = sorted((r.seq, r.item) for r in job.items().collect())
    assert got == want
    distinct = {r.item: r.first_seq for r in job.state("distinct").collect()}
    assert distinct == {1: 0, 2: 1, 3: 3, 4: 6, 5: 9, 6: 11, 7: 12}


def test_stream_restart_neither_loses_nor_repeats(spark):
    src = tempfile.mkdtemp(prefix="items-src-")
    dst = tempfile.mkdtemp(prefix="items-dst-")
    parts = [lines(spark, [BATCHES[b]]).withColumn("batch_time", F.col("batch_time") + F.expr(f"INTERVAL {10 * b} MILLISECONDS")) for b in range(4)]
    write_batches(spark, src, parts[:2])
    stream_items(spark, src, dst)
    write_batches(spark, src + "/later", parts[2:])
    job = stream_items(spark, src, dst)
    assert job.items().count() == 14
    assert job.items().select("seq").distinct().count() == 14


def test_socket_batches_are_stamped_and_landed(spark):
    from pointmine.streaming.socket import SocketItemJob

    job = SocketItemJob(spark, tempfile.mkdtemp(prefix="socket-"), session_id=5, n=6)
    # Two made-up micro-batches as a socket would deliver them, with one bad line.
    job.process(spark.createDataFrame([("1",), ("2",), ("x",), ("1",)], "value STRING"), 0)
    assert not job.enough()
    job.process(spark.createDataFrame([("3",), ("07",), ("2",)], "value STRING"), 1)
    assert job.enough()
    got = [(r.seq, r.item) for r in job.items().orderBy("seq").collect()]
    assert got == [(0, 1), (1, 2), (2, 1), (3, 3), (4, 7), (5, 2)]
    assert [r.line for r in job.quarantine().collect()] == ["x"]


def test_large_line_tables_are_cut_into_more_parts(spark, sf0001, monkeypatch):
    """The lines that one task holds do not grow with the table."""
    from pointmine.sources import items as source
    from pointmine.sources.tables import read_table

    lines = read_table(spark, sf0001, "item_lines")
    expected = sorted(source.session_items(lines).collect())
    monkeypatch.setattr(source, "TASK_LINES", 500)
    parts = source.distinct_lines(lines).rdd.getNumPartitions()
    assert parts == -(-lines.count() // 500) > 8
    assert sorted(source.session_items(lines).collect()) == expected


def test_prefix_is_the_same_however_lines_are_cut(spark, sf0001, monkeypatch):
    from pointmine.plans import items
    from pointmine.sources import items as source

    expected = sorted(items.item_prefix(spark, sf0001, 50).collect())
    monkeypatch.setattr(source, "TASK_LINES", 500)
    cut = items.item_prefix(spark, sf0001, 50)
    assert sorted(cut.collect()) == expected


def test_parts_of_lines_are_not_joined_again(spark, sf0001, monkeypatch):
    """A table just above the bound keeps its parts, although they are small in bytes."""
    from pointmine.sources import items as source
    from pointmine.sources.tables import read_table

    lines = read_table(spark, sf0001, "item_lines")
    monkeypatch.setattr(source, "TASK_LINES", lines.count() - 1)
    assert source.distinct_lines(lines).rdd.getNumPartitions() == 8
