"""First-k rows per group without sorting whole groups on one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    per_row_k: Column | None = None,
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per partition by order.  With a literal k Spark plans a
    partial WindowGroupLimit before the shuffle, so each map task sends at most
    k rows per group and a hot group never sorts on one task.  per_row_k
    further cuts each group to its own limit (k must then be the largest)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(int(k)))
    if per_row_k is not None:
        out = out.where(F.col(rank) <= per_row_k)
    return out
