"""Empty tables, far points and lines with stray line ends."""

import pytest
from pyspark.sql import functions as F

from pointmine.functions.parsing import parse_item_line, parse_point_line
from pointmine.plans import events
from pointmine.sources.tables import read_table
from tests.test_outliers import brute, neighbors


@pytest.fixture
def empty(spark, sf0001, tmp_path):
    for name in ("events", "embeddings"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_summaries_of_nothing_have_one_row(spark, empty):
    assert [tuple(r) for r in events.events_approx_outliers(spark, empty).collect()] == [(0, 0, 0)]
    assert [tuple(r) for r in events.embedding_outliers(spark, empty).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in events.events_kcenter_outliers(spark, empty).collect()] == [(0, None, None, None)]
    assert events.events_sampled_items(spark, empty).count() == 0


def test_far_points_have_exact_counts(spark):
    rows = [(0, 1e30, 1.0), (1, 1e30, 1.5), (2, -1e300, 1e300), (3, 1e29, 1.0), (4, 0.0, 0.0), (5, 0.5, 0.0), (6, 1.7e308, -1.7e308)]
    assert neighbors(spark, rows, 1.0) == brute(rows, 1.0)


def test_line_ends_are_not_trimmed(spark):
    # Made-up lines with a carriage return or line feed at their end.
    lines = spark.createDataFrame([("42\r",), ("42\n",), ("42 \t",)], "line string").select(parse_item_line(F.col("line")).alias("p"))
    assert [r.p.item for r in lines.collect()] == [None, None, 42]
    lines = spark.createDataFrame([("1,2\r",), ("1,2\n",), ("1, 2\t",)], "line string").select(parse_point_line(F.col("line")).alias("p"))
    assert [r.p.x for r in lines.collect()] == [None, None, 1.0]
