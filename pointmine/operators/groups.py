"""Attaching per-group values (one row per group) to the rows of big groups.

Joining a big table to a per-group table on the group key would send every row
of a group to one task, and one point set may hold a third of all rows.  The
per-group side is therefore broadcast when its row count, which the caller
knows exactly, is below a bound; above it, the big side is salted so that a
hot group spreads over many tasks and the small side is copied per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROWS = 1_000_000
SALTS = 64
# A key matching more big-side rows than this is split over several tasks.
HOT_ROWS = 1_000_000


def _literal(value, dtype: T.DataType) -> Column:
    """A constant column holding value, typed as dtype."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[_literal(v, dtype.elementType) for v in value])
    return F.lit(value).cast(dtype)


def _attach_one(big: DataFrame, small: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join with a one-row table as constants: a filter on the key and
    literal columns, so no join (and no cross product) is planned."""
    row = small.first()
    match = F.lit(True)
    for k in keys:
        match = match & (F.col(k) == _literal(row[k], small.schema[k].dataType))
    extra = [f for f in small.schema.fields if f.name not in keys]
    if how == "inner":
        return big.where(match).select(*big.columns, *[_literal(row[f.name], f.dataType).alias(f.name) for f in extra])
    if how == "left":
        return big.select(
            *big.columns, *[F.when(match, _literal(row[f.name], f.dataType)).alias(f.name) for f in extra]
        )
    raise ValueError(f"unsupported join type {how}")


def attach(big: DataFrame, small: DataFrame, keys: Sequence[str], small_rows: int, how: str = "inner") -> DataFrame:
    keys = list(keys)
    if small_rows == 1 and how in ("inner", "left"):
        return _attach_one(big, small, keys, how)
    if small_rows <= BROADCAST_ROWS:
        return big.join(F.broadcast(small), keys, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")


def attach_sized(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    small_rows: int,
    rows: str,
    how: str = "inner",
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Like attach, for a small side that knows in column rows how many
    big-side rows match each key.  Beyond the broadcast bound only hot keys
    are split: a key with r matching rows gets ceil(r / HOT_ROWS) salts, its
    small-side row is copied per salt and its big-side rows are spread by a
    hash.  The hot-key list has at most total rows / HOT_ROWS entries."""
    keys = list(keys)
    if small_rows <= (BROADCAST_ROWS if broadcast_rows is None else broadcast_rows):
        return big.join(F.broadcast(small.drop(rows)), keys, how)
    hot = small.where(F.col(rows) > HOT_ROWS).select(
        *keys, F.ceil(F.col(rows) / F.lit(HOT_ROWS)).cast("int").alias("_ns")
    )
    tagged = big.join(F.broadcast(hot), keys, "left")
    salted_big = tagged.withColumn(
        "_salt", F.pmod(F.xxhash64(*big.columns), F.coalesce(F.col("_ns"), F.lit(1)))
    ).drop("_ns")
    salted_small = (
        small.drop(rows)
        .join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_ns"), F.lit(1)) - 1)))
        .drop("_ns")
    )
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
