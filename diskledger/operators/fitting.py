"""Which catalog files would fit on each disk, one at a time.

A file fits a disk when its stored size is at most the disk's free space
(and, for the RAM-aware variant, at most the disk's attached RAM). Files
already placed anywhere remain candidates. All answers come from the
digit-tree prefix aggregates in :mod:`diskledger.operators.thresholds`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskledger.operators.analytics import disk_ram_summary
from diskledger.operators.thresholds import prefix_count, prefix_top_k
from diskledger.sources.catalog import Catalog


def files_fitting_disk(c: Catalog, k: int = 5) -> DataFrame:
    """disk_id, rank, file_id: the k highest file ids fitting each disk's free space."""
    return prefix_top_k(
        c.files,
        c.disks,
        value="size_needed",
        item_id="file_id",
        query_key="disk_id",
        threshold=F.col("free_space"),
        k=k,
        highest=True,
    )


def files_fitting_disk_and_ram(c: Catalog, k: int = 5) -> DataFrame:
    """disk_id, rank, file_id: the k lowest ids fitting both free space and total RAM."""
    limits = c.disks.select("disk_id", "free_space").join(disk_ram_summary(c), "disk_id")
    return prefix_top_k(
        c.files,
        limits,
        value="size_needed",
        item_id="file_id",
        query_key="disk_id",
        threshold=F.least(F.col("free_space"), F.col("entire_disk_ram")),
        k=k,
        highest=False,
    )


def files_possible_per_disk(c: Catalog) -> DataFrame:
    """disk_id, speed, files_possible: files whose size is at most the free space."""
    counts = prefix_count(
        c.files, c.disks, value="size_needed", query_key="disk_id", threshold=F.col("free_space")
    )
    return c.disks.select("disk_id", "speed").join(counts, "disk_id").select(
        "disk_id", "speed", F.col("count").alias("files_possible")
    )


def most_available_disks(c: Catalog, k: int = 5) -> DataFrame:
    """rank, disk_id, speed, files_possible for the k disks fitting the most files.

    Ties go to the faster disk, then the lower id. The top k is taken with a
    per-partition ordered limit before the single final merge.
    """
    order = [F.col("files_possible").desc(), F.col("speed").desc(), F.col("disk_id").asc()]
    top = files_possible_per_disk(c).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "disk_id", "speed", "files_possible"
    )


def fitting_files_by_key(c: Catalog, keys: DataFrame, k: int = 5) -> DataFrame:
    """disk_id, fits, rank, file_id: both lists of fitting files, for the requested disks only.

    ``fits`` is ``disk`` for the highest ids within the free space, and
    ``disk_and_ram`` for the lowest within free space and attached RAM.
    """
    wanted = keys.select("disk_id").filter(F.col("disk_id").isNotNull()).distinct()
    sub = c.with_tables(
        disks=c.disks.join(wanted, "disk_id", "left_semi"),
        ram_attachments=c.ram_attachments.join(wanted, "disk_id", "left_semi"),
    )
    by_disk = files_fitting_disk(sub, k).withColumn("fits", F.lit("disk"))
    by_ram = files_fitting_disk_and_ram(sub, k).withColumn("fits", F.lit("disk_and_ram"))
    return by_disk.unionByName(by_ram).select("disk_id", "fits", "rank", "file_id")
