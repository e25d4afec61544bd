"""pointmine: distance-based outliers, k-center clustering and frequent/distinct
items as Spark DataFrame and Structured Streaming jobs.

Every public operator takes and returns DataFrames; nothing larger than a few
rows per group ever reaches the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
