"""Structured Streaming jobs over raw item lines.

ItemStreamJob reads item lines as a stream with a declared schema and, per
micro-batch (foreachBatch):

1. drops rows repeated within the batch and rows already landed by earlier
   batches (the landed table is partitioned by day of batch_time, so only
   the days present in the batch are read);
2. lands the new lines, valid or not, under lines/day=.../batch_id=N and the
   rejected ones, with a reason, under quarantine/batch_id=N.  Both writes
   overwrite exactly the partitions of batch N, so a replayed batch (after a
   failure or a restart) replaces its own output instead of adding to it;
3. brings every registered state up to date and writes it under
   state/NAME/batch_id=N.  Where all new lines of a session come after those it
   had, its state goes on from the last version with the new items only; a late
   batch makes the session's state be computed again from its landed lines.
   progress/batch_id=N says, for each session the batch touched, how far it is.

Positions (seq) are always derived from the landed lines in (batch_time, pos)
order, so a late batch takes its place by batch_time and renumbers later
items, and cuts such as "the first n items" hold exactly whatever the batch
boundaries.  The stream's checkpoint makes a restart resume after the last
committed batch without losing or repeating lines.

A job can be given a limit of items per session.  The batch that reaches it is
landed whole, and what comes after it by batch_time is dropped before landing.
finished/batch_id=N says where sessions ended.  Lines that arrive late can only
move an end to an earlier batch, so nothing is ever missing before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pointmine.functions.parsing import parse_item_line
from pointmine.functions.times import utc_day
from pointmine.operators.groups import attach
from pointmine.session import exists
from pointmine.sources import items as I
from pointmine.sources.tables import SCHEMAS, table_path

LINE_KEY = I.LINE_KEY

# (items, old) -> rows.  items: numbered items that are new to the state; old:
# the rows kept so far for the sessions that go on, or None if there are none.
StateFn = Callable[[DataFrame, DataFrame | None], DataFrame]

# Tables of a job as they are stored, so that one without any row can be read.
STORED = {
    "lines": SCHEMAS["item_lines"] + ", item BIGINT, reason STRING, day DATE, batch_id BIGINT",
    "quarantine": "session_id BIGINT, batch_time TIMESTAMP, pos INT, line STRING, reason STRING, batch_id BIGINT",
    "progress": "session_id BIGINT, n_items BIGINT, last STRUCT<batch_time: TIMESTAMP, pos: INT>, since BIGINT, batch_id BIGINT",
    "covered": "batch_id BIGINT",
    "sizes": "session_id BIGINT, batch_time TIMESTAMP, size BIGINT, batch_id BIGINT",
    "finished": "session_id BIGINT, end TIMESTAMP, batch_id BIGINT",
}

# Files that one micro-batch reads, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000
# Steps for a backlog of any size.  Each step compares its lines with those landed
# before, so with steps of a fixed size the time would grow with the square of the backlog.
MOST_STEPS = 3
# Files into which a micro-batch writes the lines of one day.
FILES_PER_DAY = 8


@dataclass(frozen=True)
class State:
    """What a job keeps per session.  With grows, update returns only rows to
    add to those kept; otherwise all rows of the sessions it gets.  params tells
    apart states of one name that were kept with other parameters."""

    update: StateFn
    grows: bool = False
    params: tuple = ()


def read_item_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """item_lines of a folder as a streaming DataFrame with the declared schema."""
    path = table_path(folder, "item_lines")
    if max_files_per_trigger is None:
        files = len(spark.read.schema(SCHEMAS["item_lines"]).parquet(path).inputFiles())
        max_files_per_trigger = max(FILES_PER_BATCH, -(-files // MOST_STEPS))
    reader = spark.readStream.schema(SCHEMAS["item_lines"]).option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: stream its folder, keeping only that file.
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def _without_copies(lines: DataFrame) -> DataFrame:
    """One row per line key.  Copies have the same line, so it is part of the key: Spark then
    finds them by hash, where it would sort all lines to pick one text for each key.  The part
    of the day that lines are stored in is a key too, so that lines stay where they were brought."""
    key = [*LINE_KEY, "line", *(c for c in ("day", "part") if c in lines.columns)]
    first = [F.min(c).alias(c) for c in lines.columns if c not in key]
    return lines.groupBy(*key).agg(*first) if first else lines.distinct()


class ItemStreamJob:
    def __init__(self, spark: SparkSession, root: str, states: dict[str, State] | None = None, limits: DataFrame | None = None):
        """limits: session_id, most_items; a session that is not listed has no limit."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.states = states or {}
        self.limits = limits

    # -- landed data ---------------------------------------------------------

    def _read(self, sub: str, schema: StructType | str | None = None) -> DataFrame:
        """A stored table; without rows if nothing was written yet."""
        schema = schema or STORED[sub.split("/")[0]]
        path = f"{self.root}/{sub}"
        if exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def landed_lines(self) -> DataFrame:
        """All landed distinct lines with their parse result."""
        return self._read("lines")

    def items(self, sessions: DataFrame | None = None) -> DataFrame:
        """session_id, seq, item, batch_time, pos of every landed valid line,
        numbered densely per session."""
        valid = self.landed_lines().where(F.col("reason").isNull()).select(*LINE_KEY, "item")
        if sessions is not None:
            valid = valid.join(sessions, "session_id", "left_semi")
        return I.number_items(valid).select("session_id", "seq", "item", "batch_time", "pos")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").drop("batch_id")

    def progress(self, before: int | None = None) -> DataFrame:
        """Per session: items so far, the last (batch_time, pos), the batch that
        brought it there (version) and the one since which rows were only added."""
        df = self._read("progress")
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        rows = F.max_by(F.struct("n_items", "last", "since"), "batch_id")
        per = df.groupBy("session_id").agg(F.max("batch_id").alias("version"), rows.alias("p"))
        return per.select("session_id", "version", "p.*")

    def _state_folder(self, name: str) -> str:
        return "-".join(map(str, (name, *self.states[name].params)))

    def state(self, name: str, before: int | None = None) -> DataFrame:
        """Current rows of a state; with before, as they were before a batch."""
        state = self.states[name]
        nothing = self.spark.createDataFrame([], "session_id BIGINT, seq BIGINT, item BIGINT, batch_time TIMESTAMP, pos INT")
        schema = state.update(nothing, None).withColumn("batch_id", F.lit(0).cast("long")).schema
        columns = StructType([StructField(f.name, f.dataType) for f in schema])
        spans = self.progress(before).select("session_id", F.col("since" if state.grows else "version").alias("_first"), F.col("version").alias("_last"))
        kept = attach(self._read(f"state/{self._state_folder(name)}", columns), spans, ["session_id"], max(2, spans.count()))
        return kept.where(F.col("batch_id").between(F.col("_first"), F.col("_last"))).drop("batch_id", "_first", "_last")

    def _last_batch(self) -> int | None:
        return self._read("progress").agg(F.max("batch_id")).first()[0]

    def _complete_states(self) -> None:
        """Computes states anew from all landed lines if batches went by without
        them: another job wrote to this folder, or the parameters are new."""
        last = self._last_batch()
        for name, state in self.states.items():
            folder = self._state_folder(name)
            if last is None or self._read(f"covered/{folder}").where(F.col("batch_id") == last).count():
                continue
            versions = self.progress().select("session_id", F.col("version").alias("batch_id"))
            rows = attach(state.update(self.items(), None), versions, ["session_id"], max(2, versions.count()))
            rows.write.mode("overwrite").partitionBy("batch_id").parquet(f"{self.root}/state/{folder}")

    def _mark_states(self) -> None:
        """Notes up to which batch the states are complete."""
        last = self._last_batch()
        for name in self.states if last is not None else ():
            row = self.spark.createDataFrame([(last,)], STORED["covered"])
            row.write.mode("overwrite").parquet(f"{self.root}/covered/{self._state_folder(name)}")

    # -- micro-batch ---------------------------------------------------------

    def _write(self, rows: DataFrame, sub: str, batch_id: int, *partitions: str) -> None:
        """Replaces exactly what this batch wrote before, if it is a repeat."""
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions, "batch_id")
            .parquet(f"{self.root}/{sub}")
        )

    def _before_end(self, lines: DataFrame, ends: DataFrame) -> DataFrame:
        """Lines up to the end (session_id, end) of their session, and all of sessions without one."""
        kept = attach(lines, ends, ["session_id"], max(2, ends.count()), "left")
        return kept.where(F.col("end").isNull() | (F.col("batch_time") <= F.col("end"))).drop("end")

    def _unfinished(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Lines that do not lie behind the end that earlier batches gave their session."""
        ends = self._read("finished").where(F.col("batch_id") < F.lit(batch_id))
        return self._before_end(lines, ends.groupBy("session_id").agg(F.min("end").alias("end")))

    def _up_to_limit(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """New lines without those behind the batch that reaches the limit of their session."""
        key = ["session_id", "batch_time"]
        new = parsed.where(F.col("reason").isNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("size"))
        self._write(new, "sizes", batch_id)
        known = self._read("sizes").where(F.col("batch_id") <= F.lit(batch_id))
        touched = known.where(F.col("batch_id") == F.lit(batch_id)).select("session_id")
        sizes = known.join(touched, "session_id", "left_semi").groupBy(*key).agg(F.sum("size").alias("size"))
        totals = attach(I.running_totals(sizes, ["session_id"]), self.limits, ["session_id"], max(2, self.limits.count()))
        ends = totals.where(F.col("total") >= F.col("most_items")).groupBy("session_id").agg(F.min("batch_time").alias("end")).persist()
        if ends.isEmpty():
            ends.unpersist()
            return parsed
        self._write(ends, "finished", batch_id)
        ends.unpersist()
        return self._unfinished(parsed, batch_id + 1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.limits is not None:
            batch = self._unfinished(batch, batch_id)
        columns = batch.columns
        batch = batch.withColumn("day", utc_day("batch_time"))
        # The lines of a day are brought together, or every task would write a file for every day.
        # Copies meet there as well, so a first batch travels only once.
        stored = ["day", "part"]
        part = F.pmod(F.xxhash64("session_id", "batch_time"), F.lit(FILES_PER_DAY))
        new = _without_copies(I.in_parts(batch.withColumn("part", part), batch.count(), *stored))
        if exists(self.spark, f"{self.root}/lines"):
            days = [r[0] for r in batch.select("day").distinct().collect()]
            earlier = self._read("lines").where(F.col("day").isin(days) & (F.col("batch_id") < F.lit(batch_id))).select(*LINE_KEY)
            new = new.join(earlier, LINE_KEY, "left_anti").repartition(*stored) if days else new
        parsed = new.withColumn("p", parse_item_line(F.col("line"))).select(*columns, "p.item", "p.reason", "day")
        if self.limits is not None:
            parsed = self._up_to_limit(parsed.persist(), batch_id)
        self._write(parsed, "lines", batch_id, "day")
        parsed.unpersist()
        # All else is made from the lines as they were written, so they need not be kept in memory.
        landed = self._read("lines").where(F.col("batch_id") == F.lit(batch_id))
        self._write(landed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason"), "quarantine", batch_id)
        self._advance(landed.where(F.col("reason").isNull()).select(*LINE_KEY, "item"), batch_id)

    def _advance(self, valid: DataFrame, batch_id: int) -> None:
        """Brings the states of the touched sessions up to date."""
        # Batches are summed up first: structs are compared after sorting, which all lines need not go through.
        batches = valid.groupBy("session_id", "batch_time").agg(F.min("pos").alias("low"), F.max("pos").alias("high"), F.count(F.lit(1)).alias("size"))
        first, last = (F.struct("batch_time", F.col(c).alias("pos")) for c in ("low", "high"))
        touched = batches.groupBy("session_id").agg(F.min(first).alias("first"), F.max(last).alias("new_last"), F.sum("size").alias("new"))
        touched = (
            touched.join(self.progress(batch_id), "session_id", "left")
            .withColumn("late", F.coalesce(F.col("first") < F.col("last"), F.lit(False)))
            .withColumn("goes_on", F.col("last").isNotNull() & ~F.col("late"))
            .persist()
        )
        n_touched = touched.count()
        if n_touched and self.states:
            late = touched.where("late").select("session_id")
            offsets = touched.select("session_id", "late", F.coalesce("n_items", F.lit(0)).alias("offset"))
            items = attach(I.number_items(valid), offsets, ["session_id"], n_touched).where("NOT late")
            items = items.select("session_id", (F.col("seq") + F.col("offset")).alias("seq"), "item", "batch_time", "pos")
            if not late.isEmpty():
                items = items.unionByName(self.items(late))
            items = items.persist()
            going = touched.where("goes_on").select("session_id")
            for name, state in self.states.items():
                old = None
                if not going.isEmpty():
                    old = self.state(name, batch_id).join(F.broadcast(going) if n_touched < 1_000_000 else going, "session_id", "left_semi")
                self._write(state.update(items, old), f"state/{self._state_folder(name)}", batch_id)
            items.unpersist()
        if n_touched:
            self._write(
                touched.select(
                    "session_id",
                    (F.coalesce("n_items", F.lit(0)) + F.col("new")).alias("n_items"),
                    F.greatest("last", "new_last").alias("last"),
                    F.when(F.col("goes_on"), F.col("since")).otherwise(F.lit(batch_id)).cast("long").alias("since"),
                ),
                "progress",
                batch_id,
            )
        touched.unpersist()

    def run(self, stream: DataFrame, available_now: bool = True) -> None:
        """Runs the stream to the end of the available input (or until
        stopped), checkpointing progress under root/checkpoint."""
        self._complete_states()
        writer = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 milliseconds")
        q = writer.start()
        if available_now:
            q.awaitTermination()
        else:
            q.processAllAvailable()
            q.stop()
        self._mark_states()
