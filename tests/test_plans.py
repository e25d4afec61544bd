"""Physical plans: no pair enumeration, no row-at-a-time Python, pruned scans."""

import pytest
from pointmine.plans import events, items, points
from pointmine.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: points.approx_outlier_counts(s, f),
        lambda s, f: points.exact_outliers(s, f),
        lambda s, f: points.neighbor_counts(s, f),
        lambda s, f: events.events_approx_outliers(s, f),
        lambda s, f: events.embedding_outliers(s, f),
        lambda s, f: items.frequent_items_report(s, f),
        lambda s, f: items.distinct_items_by_stream(s, f),
    ],
)
def test_no_cross_joins_or_python_rows(spark, sf0001, build):
    p = plan(build(spark, sf0001))
    assert not [w for w in FORBIDDEN if w in p], p


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(points.approx_outlier_counts(spark, sf0001))
    assert "ReadSchema: struct<set_id:bigint,x:double,y:double>" in p
    assert "source" not in p.split("ReadSchema")[1].split("\n")[0]


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    p = plan(points.smallest_cells(spark, sf0001))
    assert "WindowGroupLimit" in p


def test_item_counts_scan_once_without_a_join(spark, sf0001):
    spark.catalog.clearCache()
    p = plan(items.item_counts(spark, sf0001))
    assert p.count("FileScan") == 1 and "Join" not in p


def test_cells_are_not_shuffled_after_they_spread(spark, sf0001):
    # Read from the result down: the 49 offsets are expanded above the last exchange.
    spark.catalog.clearCache()
    p = plan(points.cell_neighborhoods(spark, sf0001))
    assert p.index("Generate") < p.index("Exchange")


def test_numbering_shuffles_the_lines_once(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shuffles that are used again show only in a final plan
    try:
        text = plan(items.item_prefix(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan") == 1
