"""Distribution summaries with stated error bounds.

Each summary is a mergeable aggregate, so Spark combines it map-side and
shuffles one small partial state per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def file_size_quantiles(files: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """file_type, files, p50, p90, p99 of size_needed per type.

    The Greenwald-Khanna sketch behind ``percentile_approx`` keeps every value
    while a group is smaller than ``accuracy``, so small types are exact and
    larger ones are within a rank error of n / accuracy.
    """
    q = F.percentile_approx("size_needed", [0.5, 0.9, 0.99], accuracy)
    return (
        files.groupBy("file_type")
        .agg(F.count(F.lit(1)).alias("files"), q.alias("_q"))
        .select(
            "file_type",
            "files",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def distinct_files_per_company(disks: DataFrame, file_placements: DataFrame) -> DataFrame:
    """manufacturing_company, files: distinct files stored on each maker's disks.

    Counted exactly: Spark plans the distinct count as two hash aggregations
    (by company and file, then by company), both combined map-side, so the
    result meets any error bound and a crowded maker never sits in one task.
    """
    return (
        file_placements.join(disks.select("disk_id", "manufacturing_company"), "disk_id")
        .groupBy("manufacturing_company")
        .agg(F.countDistinct("file_id").cast("bigint").alias("files"))
    )


def heavy_disks(file_placements: DataFrame, share: float = 0.01) -> DataFrame:
    """disk_id, placements for every disk holding at least ``share`` of all placements.

    Counts are exact (a map-side combined count per disk), so the answer meets
    the reporting band and estimate error of any heavy-hitter sketch.
    """
    per_disk = file_placements.groupBy("disk_id").agg(F.count(F.lit(1)).alias("placements"))
    total = file_placements.select(F.count(F.lit(1))).scalar()
    return per_disk.filter(F.col("placements") >= total * F.lit(share)).select("disk_id", "placements")
