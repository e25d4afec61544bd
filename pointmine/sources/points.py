"""Point sources: the curated points table and raw landed point text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointmine.functions.geometry import usable
from pointmine.functions.parsing import parse_point_line
from pointmine.operators.groups import attach


def usable_points(points: DataFrame) -> DataFrame:
    """Rows whose x and y are both finite; the only rows any geometry sees."""
    return points.where(usable("x", "y"))


def count_points(points: DataFrame) -> DataFrame:
    """Per set: all rows, usable points (duplicates included) and the rest."""
    ok = usable("x", "y")
    return (
        points.groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(ok, F.lit(1))).alias("n_points"))
        .select("set_id", "n_rows", "n_points", (F.col("n_rows") - F.col("n_points")).alias("n_unusable"))
    )


def assign_shards(points: DataFrame, shards: int, id_col: str = "point_id") -> DataFrame:
    """shard = id modulo L (non-negative), a pure function of the row."""
    return points.withColumn("shard", F.pmod(F.col(id_col), F.lit(int(shards))).cast("int"))


def first_loads(point_lines: DataFrame) -> DataFrame:
    """Only the earliest load of each file counts, and rows repeated within a
    load count once.  The earliest load is found by an aggregate, then joined
    back on (file_name, landed_at)."""
    first = point_lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return point_lines.join(first, ["file_name", "landed_at"], "left_semi").dropDuplicates(
        ["file_name", "landed_at", "line_no"]
    )


def parse_point_lines(point_lines: DataFrame) -> DataFrame:
    """Every line of the first load of each file with its parse result:
    file_name, line_no, set_id, line, x, y, reason (null when accepted,
    'blank' for skipped blank lines)."""
    return first_loads(point_lines).select(
        "file_name", "line_no", "set_id", "line", parse_point_line(F.col("line")).alias("p")
    ).select("file_name", "line_no", "set_id", "line", "p.x", "p.y", "p.reason")


def read_points(point_lines: DataFrame) -> DataFrame:
    """Accepted points: file_name, line_no, set_id, x, y."""
    return parse_point_lines(point_lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "set_id", "x", "y"
    )


def rejected_point_lines(point_lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank lines that were not accepted, with a reason."""
    return parse_point_lines(point_lines).where(
        F.col("reason").isNotNull() & (F.col("reason") != "blank")
    ).select("file_name", "line_no", "set_id", "line", "reason")


def read_point_text(spark: SparkSession, path: str, set_id: int | None = None, landed_at=None) -> DataFrame:
    """Raw headerless point text files under path as point_lines rows:
    file_name, line_no (1-based), line, set_id, landed_at.

    Files are read in splits, so they may be larger than any task's memory.
    Lines are counted within each split, and the lines of the splits before it
    are added.  A byte order mark at the start of a file is not part of its first
    line, and a carriage return before a line feed ends the line too."""
    block = F.struct(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"))
    lines = spark.read.schema("value STRING").text(path, lineSep="\n").select("value", block.alias("b")).select("b.*", "value")
    numbered = lines.mapInArrow(_number_lines, "file_name string, start bigint, in_split bigint, line string")
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy("file_name", "start").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("file_name", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")).persist()
    stamp = F.current_timestamp() if landed_at is None else F.lit(landed_at).cast("timestamp")
    return attach(numbered, offsets, ["file_name", "start"], offsets.count()).select(
        "file_name",
        (F.col("offset") + F.col("in_split")).alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
        F.lit(set_id).cast("long").alias("set_id"),
        stamp.alias("landed_at"),
    )


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split from 1; a task reads a split in order."""
    split, seen = None, 0
    for batch in batches:
        numbers = []
        for own in zip(batch.column("file_name").to_pylist(), batch.column("start").to_pylist(), strict=True):
            seen = seen + 1 if own == split else 1
            split = own
            numbers.append(seen)
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_name"), batch.column("start"), pa.array(numbers, pa.int64()), batch.column("value")],
            ["file_name", "start", "in_split", "line"],
        )
