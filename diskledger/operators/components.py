"""Groups of disks connected through shared files.

Connected components of the bipartite file-disk graph by minimum-label
propagation: every disk starts with its own id; each pass gives every file the
smallest label of its disks and every disk the smallest label of its files.
Both steps are hash aggregations (combined map-side, so a crowded disk or a
widely copied file never gathers into one task). Each pass also lets a disk
adopt the label of the disk its label names (pointer jumping), which shortens
long chains. Labels are written out after every pass, which cuts the lineage, and
the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskledger.sources.catalog import materialize


def disk_replica_groups(disks: DataFrame, file_placements: DataFrame) -> DataFrame:
    """disk_id, group_id (the smallest disk_id of the disk's group)."""
    pl = file_placements.select("file_id", "disk_id")
    labels = disks.select("disk_id", F.col("disk_id").alias("group_id"))
    labels = materialize(labels, "disk-groups")
    while True:
        file_label = pl.join(labels, "disk_id").groupBy("file_id").agg(F.min("group_id").alias("fl"))
        via_files = pl.join(file_label, "file_id").groupBy("disk_id").agg(F.min("fl").alias("vl"))
        stepped = (
            labels.join(via_files, "disk_id", "left")
            .select("disk_id", F.least("group_id", F.coalesce("vl", "group_id")).alias("group_id"))
        )
        jumped = materialize(
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.group_id") == F.col("t.disk_id"), "left")
            .select(
                F.col("s.disk_id").alias("disk_id"),
                F.least(F.col("s.group_id"), F.coalesce(F.col("t.group_id"), F.col("s.group_id"))).alias(
                    "group_id"
                ),
            ),
            "disk-groups",
        )
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "disk_id")
            .filter(F.col("n.group_id") != F.col("o.group_id"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
