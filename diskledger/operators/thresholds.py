"""Per-disk answers over "every file whose size is at most a threshold".

The naive plan compares every file with every disk (a nested-loop range
join). Instead, sizes are indexed by a base-16 digit tree: a node at level k
covers all sizes sharing the digits above k, so the closed range
[0, threshold] is the disjoint union of at most 15 nodes per level, 240 in
all. Each file lands in one node per level (16 levels cover 64-bit sizes),
each node keeps a pre-aggregated summary (a count, or its best k ids), and a
disk's answer is an equi-join of its <= 240 node keys with the node table.
Everything is a hash aggregation or equi-join; no group ever holds more than
k ids, and the work is linear in files and disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 4
LEVELS = 16  # 16 digits of 4 bits cover every 64-bit size


def _value_nodes(df: DataFrame, value: str) -> DataFrame:
    """One row per (level, node) containing each value."""
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn(
        "node", F.expr(f"shiftright({value}, level * {DIGIT_BITS})")
    )


def _threshold_nodes(df: DataFrame, threshold: Column) -> DataFrame:
    """One row per (level, node) whose sizes all lie in [0, threshold]."""
    bound = F.least(threshold, F.lit(2**63 - 2)) + 1  # exclusive upper bound
    out = (
        df.withColumn("_bound", bound)
        .filter(F.col("_bound") > 0)
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
        .withColumn("_digit", F.expr(f"shiftright(_bound, level * {DIGIT_BITS}) & 15"))
        .filter(F.col("_digit") > 0)
        .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_digit") - 1)))
        .withColumn(
            "node",
            F.expr(f"shiftright(_bound, level * {DIGIT_BITS}) - _digit + _j"),
        )
    )
    return out.drop("_bound", "_digit", "_j")


def _best_k(df: DataFrame, keys: list[str], order: Column, k: int) -> DataFrame:
    """Keep the k best rows per key; Spark applies the limit map-side too."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def prefix_top_k(
    items: DataFrame,
    queries: DataFrame,
    *,
    value: str,
    item_id: str,
    query_key: str,
    threshold: Column,
    k: int,
    highest: bool,
) -> DataFrame:
    """For each query, the k best item ids among items with value <= threshold.

    Returns query_key, rank (1 = best), item_id. ``highest`` picks the largest
    ids; otherwise the smallest. Queries with no qualifying item give no rows.
    """
    order = F.col(item_id).desc() if highest else F.col(item_id).asc()
    per_value = _best_k(items.select(value, item_id), [value], order, k)
    nodes = _best_k(_value_nodes(per_value, value).drop(value), ["level", "node"], order, k)
    qnodes = _threshold_nodes(queries.select(query_key, threshold.alias("_t")), F.col("_t")).select(
        query_key, "level", "node"
    )
    cand = qnodes.join(nodes, ["level", "node"]).select(query_key, item_id)
    w = Window.partitionBy(query_key).orderBy(order)
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(query_key, "rank", item_id)
    )


def prefix_count(items: DataFrame, queries: DataFrame, *, value: str, query_key: str, threshold: Column) -> DataFrame:
    """For each query, the number of items with value <= threshold (0 if none)."""
    hist = items.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    nodes = _value_nodes(hist, value).groupBy("level", "node").agg(F.sum("_n").alias("_n"))
    qnodes = _threshold_nodes(queries.select(query_key, threshold.alias("_t")), F.col("_t")).select(
        query_key, "level", "node"
    )
    counted = qnodes.join(nodes, ["level", "node"]).groupBy(query_key).agg(F.sum("_n").alias("count"))
    return queries.select(query_key).join(counted, query_key, "left").select(
        query_key, F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
