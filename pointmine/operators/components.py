"""Connected components of links between numbered nodes, for many groups at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.session import work_dir


def components(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From links (keys, a, b) to (keys, node, root): root is the smallest node that can be reached.

    Nodes without a link, and the roots themselves, have no row.  In every round
    each node hands its larger neighbours to its smallest one, then all but its
    smallest, so a chain of n links takes about log(n) rounds; only the smallest
    neighbour of a node is ever gathered, never all of them.
    """
    keys = list(keys)
    spark, folder, done = links.sparkSession, work_dir(links.sparkSession, "components"), count()

    def stored(rows: DataFrame) -> DataFrame:
        """Rows as a written table, whose true size Spark knows; estimates would multiply with every round."""
        path = f"{folder}/{next(done)}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def falling(a: str, b: str) -> list:
        return [*keys, F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    links = stored(links.where("a <> b").select(*falling("a", "b")).distinct())
    before = None
    while (state := _state(links, keys)) != before:
        before = state
        both = links.union(links.select(*keys, "b", "a"))
        smallest = both.groupBy(*keys, "a").agg(F.min("b").alias("low"))
        handed = both.join(smallest, [*keys, "a"]).where("b > a").select(*keys, F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = handed.groupBy(*keys, "a").agg(F.min("b").alias("low"))
        rest = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        links = stored(handed.join(smallest, [*keys, "a"]).select(*keys, rest.alias("a"), F.col("low").alias("b")).distinct())
    return links.select(*keys, F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame, keys: list[str]) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64(*keys, "a", "b")), F.sum(F.xxhash64(*keys, "b", "a").cast("decimal(38,0)"))).first())
