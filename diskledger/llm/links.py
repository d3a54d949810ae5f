"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskledger.sources.catalog import materialize


def components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node in ``links`` (a, b).

    Every node takes the smallest label among its neighbours, then the label of
    the node that its label names, which halves long chains. Labels are written
    after each pass; the loop ends when none has changed.
    """
    links = links.select("a", "b").filter("a != b").distinct()
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearby"))
        )
        stepped = labels.join(near, "node").select(
            "node", F.least("component", "nearby").alias("target"), F.col("component").alias("old")
        )
        jumped = materialize(
            stepped.join(labels.select(F.col("node").alias("target"), F.col("component").alias("next")), "target")
            .select("node", F.least("target", "next").alias("component"), "old"),
            "labels",
        )
        labels = jumped.select("node", "component")
        if jumped.filter("component != old").isEmpty():
            return labels


def hanging_together(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids of a matrix's rows and columns, the smallest id that they reach through ``linked``.

    Linking every id to what it reaches keeps together all that the matrix
    links, with one link for each id instead of one for each pair.
    """
    most = np.iinfo(np.int64).max
    left, right = rows.copy(), columns.copy()
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], most).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right, most).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right
