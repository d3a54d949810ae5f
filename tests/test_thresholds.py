"""Counts of values up to a threshold, also for sizes beyond 32 bits."""

from pyspark.sql import functions as F

from diskledger.operators.thresholds import prefix_count


def test_counts_cover_64_bit_sizes(spark):
    sizes = [0, 5, 2**31 + 7, 2**62, 2**63 - 2]
    limits = [-1, 4, 5, 2**31 + 6, 2**31 + 7, 2**62, 2**63 - 1]
    items = spark.createDataFrame([(s,) for s in sizes], "size long")
    queries = spark.createDataFrame(list(enumerate(limits)), "key long, most long")
    found = prefix_count(items, queries, value="size", query_key="key", threshold=F.col("most"))
    assert {r.key: r["count"] for r in found.collect()} == {k: sum(s <= m for s in sizes) for k, m in enumerate(limits)}
