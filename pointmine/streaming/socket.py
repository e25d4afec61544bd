"""Items read live from a generator's text socket.

A socket source delivers bare lines without a session, a batch time or a
position, and cannot replay after a failure.  SocketItemJob stamps each
micro-batch with its session, a batch time derived from the batch id and the
position of each line within the batch (in arrival order), lands it with
ItemStreamJob, and stops the query once the session has n valid items.
Because the source cannot replay, delivery is at most once across a crash;
landing stays idempotent for batches Spark does retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointmine.streaming.items import ItemStreamJob

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()


class SocketItemJob(ItemStreamJob):
    def __init__(self, spark: SparkSession, root: str, session_id: int, n: int, states=None, interval_ms: int = 10):
        super().__init__(spark, root, states)
        self.session_id = int(session_id)
        self.n = int(n)
        self.interval_ms = int(interval_ms)
        self.query = None

    def stamp(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """session_id, batch_time, pos, line, received_at for one micro-batch."""
        t = EPOCH + dt.timedelta(milliseconds=self.interval_ms * int(batch_id))
        order = Window.orderBy(F.monotonically_increasing_id())
        return batch.select(
            F.lit(self.session_id).cast("long").alias("session_id"),
            F.lit(t).cast("timestamp").alias("batch_time"),
            (F.row_number().over(order) - 1).cast("int").alias("pos"),
            F.col("value").alias("line"),
            F.current_timestamp().alias("received_at"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(self.stamp(batch, batch_id), batch_id)

    def enough(self) -> bool:
        return self.landed_lines().where(F.col("reason").isNull()).limit(self.n).count() >= self.n

    def run_until_n(self, host: str, port: int, poll_seconds: float = 1.0) -> None:
        """Reads the socket until n valid items have landed, then stops the
        query from outside its callback."""
        q = (
            socket_lines(self.spark, host, port)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(processingTime=f"{self.interval_ms} milliseconds")
            .start()
        )
        self.query = q
        while q.isActive and not self.enough():
            q.awaitTermination(poll_seconds)
        q.stop()
