"""Item lines: replay removal, integer parsing and dense per-session positions.

A line is identified by (session_id, batch_time, pos); replays repeat that
key with identical content and count once.  Valid lines are numbered per
session in (batch_time, pos) order without gaps:

    seq = offset of the batch within its session + rank of pos in the batch

The batch offset is a running sum over per-batch counts (one row per batch,
hundreds of times fewer than lines), itself taken in two levels (hourly
buckets, then batches within a bucket), and the rank is a window over one
batch, so no step orders all lines or all batches of a session on one task.  All steps share one
hash partitioning of the lines on (session_id, batch_time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointmine.functions.parsing import parse_item_line

#: Lines that one task holds to find copies and to number them.
TASK_LINES = 1_000_000

LINE_KEY = ["session_id", "batch_time", "pos"]
BATCH_KEY = ["session_id", "batch_time"]


def in_parts(lines: DataFrame, count: int, *by: str) -> DataFrame:
    """Lines partitioned by some columns, with about TASK_LINES in a part at most.

    A number that is left to Spark is lowered by the bytes of the parts, which tell little
    about the memory that their lines take."""
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(usual, -(-count // TASK_LINES)), *by) if count > TASK_LINES else lines.repartition(*by)


def distinct_lines(item_lines: DataFrame) -> DataFrame:
    """One row per (session_id, batch_time, pos), with its line.  Rows equal in
    that key are copies, so a hash distinct over the key and the line removes
    replays; the key columns are never null, and saying so keeps the plans of
    all branches that read these lines identical, so their exchange is reused.

    The number of parts follows from the number of lines, so that the memory of a
    task does not grow with the table."""
    lines = item_lines.where(F.col("session_id").isNotNull() & F.col("batch_time").isNotNull()).select(*LINE_KEY, "line")
    return in_parts(lines, item_lines.count(), *BATCH_KEY).distinct()


def parsed_lines(item_lines: DataFrame) -> DataFrame:
    """Distinct lines with item (null when rejected) and reason."""
    return distinct_lines(item_lines).select(*LINE_KEY, "line", parse_item_line(F.col("line")).alias("p")).select(
        *LINE_KEY, "line", "p.item", "p.reason"
    )


def valid_items(item_lines: DataFrame) -> DataFrame:
    """session_id, item of every valid line, without positions."""
    return parsed_lines(item_lines).where(F.col("reason").isNull()).select("session_id", "item")


def rejected_item_lines(item_lines: DataFrame) -> DataFrame:
    """Quarantine: session_id, batch_time, pos, line, reason."""
    return parsed_lines(item_lines).where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def running_totals(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds total, the running sum of size per keys in batch_time order
    (including the row itself), to a frame of keys + batch_time + size.

    The sum is taken in two levels so that no task orders all batches of a
    long session: totals of hourly buckets are summed along each group (a
    few rows per hour), then batches are summed within one bucket."""
    # Never null, so that joining on it adds no condition to one of the plans that read
    # the lines; with equal plans they are shuffled once for all.
    hour = F.coalesce(F.date_trunc("hour", F.col("batch_time")), F.timestamp_seconds(F.lit(0)))
    sizes = sizes.withColumn("bucket", hour)
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        sizes.groupBy(*keys, "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("bucket_offset", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
        .drop("bucket_size")
    )
    within = Window.partitionBy(*keys, "bucket").orderBy("batch_time").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sizes.join(buckets, [*keys, "bucket"])
        .withColumn("total", (F.col("bucket_offset") + F.sum("size").over(within)).cast("long"))
        .drop("bucket", "bucket_offset")
    )


def batch_sizes(valid: DataFrame) -> DataFrame:
    """session_id, batch_time, size, total (running size per session in
    batch_time order, including the batch itself)."""
    sizes = valid.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("size"))
    return running_totals(sizes, ["session_id"]).select(*BATCH_KEY, "size", "total")


def number_items(valid: DataFrame) -> DataFrame:
    """Adds seq, dense from 0 per session in (batch_time, pos) order."""
    offsets = batch_sizes(valid).select(*BATCH_KEY, (F.col("total") - F.col("size")).alias("offset"))
    in_batch = Window.partitionBy(*BATCH_KEY).orderBy("pos")
    # Ranked before the join, which can then use the order of the lines and sorts them no second time.
    ranked = valid.withColumn("seq", F.row_number().over(in_batch))
    return ranked.join(offsets, BATCH_KEY).withColumn("seq", F.col("offset") + F.col("seq") - F.lit(1)).drop("offset")


def session_items(item_lines: DataFrame) -> DataFrame:
    """session_id, seq, item, batch_time, pos for every valid line."""
    valid = parsed_lines(item_lines).where(F.col("reason").isNull()).select(*LINE_KEY, "item")
    return number_items(valid).select("session_id", "seq", "item", "batch_time", "pos")
