"""Declared schemas of the input tables, read without inference.

Every reader takes the folder that holds the tables; a table named NAME is the
Parquet data at <folder>/NAME.parquet.  Declaring the schema keeps the scan to
the named columns, so later projections prune the Parquet read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "point_sets": "set_id BIGINT, name STRING, kind STRING, coord_unit STRING, "
    "registered_at TIMESTAMP, description STRING",
    "points": "point_id BIGINT, set_id BIGINT, x DOUBLE, y DOUBLE, source STRING, added_at TIMESTAMP",
    "point_lines": "file_name STRING, line_no BIGINT, line STRING, set_id BIGINT, landed_at TIMESTAMP",
    "item_sources": "stream_id BIGINT, name STRING, host STRING, port INT, opened_at TIMESTAMP, note STRING",
    "item_sessions": "session_id BIGINT, stream_id BIGINT, client STRING, started_at TIMESTAMP, "
    "stopped_at TIMESTAMP",
    "item_lines": "session_id BIGINT, batch_time TIMESTAMP, pos INT, line STRING, received_at TIMESTAMP",
    "run_params": "run_id BIGINT, job STRING, set_id BIGINT, stream_id BIGINT, d DOUBLE, m BIGINT, "
    "k BIGINT, l BIGINT, n BIGINT, phi DOUBLE, epsilon DOUBLE, delta DOUBLE, threshold BIGINT, "
    "seed BIGINT, note STRING, created_at TIMESTAMP",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
