"""Read-only jobs: each takes a SparkSession and the folder holding the
catalog tables and request logs, and returns the answer as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskledger.operators import analytics, closeness, fitting, sketches
from diskledger.operators.components import disk_replica_groups as _replica_groups
from diskledger.sources.catalog import read_catalog, read_log


def disk_ram_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.disk_ram_summary(read_catalog(spark, folder))


def disk_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.disk_file_summary(read_catalog(spark, folder))


def average_file_size(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.average_file_size(read_catalog(spark, folder))


def disk_total_ram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.disk_total_ram(read_catalog(spark, folder))


def cost_for_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cost_for_type(read_catalog(spark, folder))


def cost_per_disk(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cost_per_disk(read_catalog(spark, folder))


def company_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.company_exclusive(read_catalog(spark, folder))


def conflicting_disks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.conflicting_disks(read_catalog(spark, folder))


def disk_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.disk_report(read_catalog(spark, folder))


def replication_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.replication_histogram(read_catalog(spark, folder))


def unplaced_files(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unplaced_files(read_catalog(spark, folder))


def type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.type_summary(read_catalog(spark, folder))


def disk_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.disk_pair_overlap(read_catalog(spark, folder))


def get_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files named by the placement log, looked up in one join."""
    return analytics.get_files(read_catalog(spark, folder), read_log(spark, folder, "placement_requests"))


def get_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Disks named by the placement log, with their current free space."""
    return analytics.get_disks(read_catalog(spark, folder), read_log(spark, folder, "placement_requests"))


def get_rams(spark: SparkSession, folder: str) -> DataFrame:
    """RAM modules named by the attachment log."""
    return analytics.get_rams(read_catalog(spark, folder), read_log(spark, folder, "attach_requests"))


def disk_answers_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per-disk answers for the disks named by the attachment log."""
    return analytics.disk_answers_by_key(
        read_catalog(spark, folder), read_log(spark, folder, "attach_requests")
    )


def files_fitting_disk(spark: SparkSession, folder: str) -> DataFrame:
    return fitting.files_fitting_disk(read_catalog(spark, folder))


def files_fitting_disk_and_ram(spark: SparkSession, folder: str) -> DataFrame:
    return fitting.files_fitting_disk_and_ram(read_catalog(spark, folder))


def files_possible_per_disk(spark: SparkSession, folder: str) -> DataFrame:
    return fitting.files_possible_per_disk(read_catalog(spark, folder))


def most_available_disks(spark: SparkSession, folder: str) -> DataFrame:
    return fitting.most_available_disks(read_catalog(spark, folder))


def close_files(spark: SparkSession, folder: str) -> DataFrame:
    c = read_catalog(spark, folder)
    return closeness.close_files(c.files, c.file_placements)


def close_files_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Close files for the file ids named in the delete log."""
    c = read_catalog(spark, folder)
    return closeness.close_files_by_key(c.files, c.file_placements, read_log(spark, folder, "delete_requests"))


def file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.file_size_quantiles(read_catalog(spark, folder).files)


def distinct_files_per_company(spark: SparkSession, folder: str) -> DataFrame:
    c = read_catalog(spark, folder)
    return sketches.distinct_files_per_company(c.disks, c.file_placements)


def heavy_disks(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_disks(read_catalog(spark, folder).file_placements)


def disk_replica_groups(spark: SparkSession, folder: str) -> DataFrame:
    c = read_catalog(spark, folder)
    return _replica_groups(c.disks, c.file_placements)


def close_files_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate volume of the close-file search by number of disks, to plan for it."""
    c = read_catalog(spark, folder)
    return closeness.candidate_volume(c.files, c.file_placements)


def fitting_files_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Files that fit the disks named by the disk requests."""
    return fitting.fitting_files_by_key(read_catalog(spark, folder), read_log(spark, folder, "disk_requests"))


def last_copies_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Files that the requested disk deletes would leave on no disk."""
    return analytics.last_copies_at_risk(read_catalog(spark, folder), read_log(spark, folder, "delete_requests"))


def disk_failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Files that each disk's failure would lose, or leave with a single copy."""
    return analytics.disk_failure_impact(read_catalog(spark, folder))
