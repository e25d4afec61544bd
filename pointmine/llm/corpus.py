"""Reading corpus tables and keeping intermediate results of long jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pointmine.llm.arrays import text_slices, words
from pointmine.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """Compute a frame now and keep it in the session's shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def add_word_counts(docs: DataFrame, text: str = "text", name: str = "size") -> DataFrame:
    """Replace the text column by its number of words (null text: 0)."""
    kept = [c for c in docs.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [n for _, offsets, data in text_slices(batch.column(text)) for n in words_per_text(offsets, data)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sizes, pa.int64())], [*kept, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    return docs.mapInArrow(count, ", ".join([*fields, f"`{name}` bigint"]))


def words_per_text(offsets, data) -> list[int]:
    first = words(offsets, data, hashed=False)[3]
    return (first[1:] - first[:-1]).tolist()


def keep_rows(docs: DataFrame, wanted: Callable[[pa.Array], list[bool]], text: str = "text") -> DataFrame:
    """Rows whose text is wanted, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column(text)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def replace_text(docs: DataFrame, change: Callable[[list[str]], list[str]], text: str = "text", length: str = "n_chars") -> DataFrame:
    """Rows with changed texts; a length column follows if there is one.  Null texts stay."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(text)
            new = pa.array(change(pc.fill_null(old, "").to_pylist()), old.type)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[text] = pc.if_else(pc.is_null(old), old, new)
            if length in columns:
                changed = pc.not_equal(pc.fill_null(old, ""), new)
                size = pc.utf8_length(new).cast(columns[length].type)
                columns[length] = pc.if_else(changed, size, columns[length])
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(rewrite, docs.schema)
