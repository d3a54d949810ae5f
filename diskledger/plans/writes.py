"""Write jobs: apply one request log to the stored catalog and persist the result.

Each job takes a SparkSession and the folder holding the catalog tables and
request logs. It applies the log with the matching operator, writes the
changed catalog tables and the per-request outcomes to a new folder under the
cluster's shared folder (``spark.checkpoint.dir``), and returns the outcomes
read back from what was written, so the answer is exactly what was persisted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskledger.operators import allocation, analytics, attachment, checks, deletes, ingest, placement, request_reports, rows
from diskledger.sources.catalog import (
    Catalog,
    new_location,
    read_catalog,
    read_log,
    read_table,
    table_path,
    write_tables,
)
from diskledger.sources.schemas import USER_REQUESTS, USERS

WriteOp = Callable[[Catalog, DataFrame], tuple[Catalog, DataFrame]]

# Per write: the log it reads, the operator, the outcome columns (SQL
# expressions), and the catalog tables it changes.
WRITES: dict[str, tuple[str, WriteOp, list[str], list[str]]] = {
    "ingest_files": ("file_requests", ingest.ingest_files, ["seq", "file_id", "status"], ["files"]),
    "ingest_disks": ("disk_requests", ingest.ingest_disks, ["seq", "disk_id", "status"], ["disks"]),
    "ingest_rams": ("ram_requests", ingest.ingest_rams, ["seq", "ram_id", "status"], ["rams"]),
    "ingest_disk_file_pairs": ("pair_requests", ingest.ingest_disk_file_pairs, ["seq", "status"], ["disks", "files"]),
    "place_files": (
        "placement_requests",
        placement.place_files,
        ["seq", "file_id", "disk_id", "status"],
        ["file_placements", "disks"],
    ),
    "unplace_files": (
        "placement_requests",
        placement.unplace_files,
        ["seq", "file_id", "disk_id", "status"],
        ["file_placements", "disks"],
    ),
    "apply_placement_log": (
        "placement_requests",
        placement.apply_placement_log,
        ["seq", "action", "status"],
        ["file_placements", "disks"],
    ),
    "attach_rams": ("attach_requests", attachment.attach_rams, ["seq", "ram_id", "disk_id", "status"], ["ram_attachments"]),
    "detach_rams": ("attach_requests", attachment.detach_rams, ["seq", "ram_id", "disk_id", "status"], ["ram_attachments"]),
    "apply_attachment_log": (
        "attach_requests",
        attachment.apply_attachment_log,
        ["seq", "action", "status"],
        ["ram_attachments"],
    ),
    "delete_files": (
        "delete_requests",
        deletes.delete_files,
        ["seq", "entity_id AS file_id", "status"],
        ["files", "file_placements", "disks"],
    ),
    "delete_disks": (
        "delete_requests",
        deletes.delete_disks,
        ["seq", "entity_id AS disk_id", "status"],
        ["disks", "file_placements", "ram_attachments"],
    ),
    "delete_rams": (
        "delete_requests",
        deletes.delete_rams,
        ["seq", "entity_id AS ram_id", "status"],
        ["rams", "ram_attachments"],
    ),
    "apply_delete_log": (
        "delete_requests",
        deletes.apply_delete_log,
        ["seq", "entity", "entity_id", "status"],
        ["files", "disks", "rams", "file_placements", "ram_attachments"],
    ),
}


def run_write(spark: SparkSession, folder: str, name: str, target: str | None = None) -> DataFrame:
    """Apply write ``name`` to the catalog in ``folder``; persist tables and outcomes."""
    log, op, columns, changed = WRITES[name]
    c = read_catalog(spark, folder)
    new, applied = op(c, read_log(spark, folder, log).drop("requested_at"))
    out = target or new_location(spark, name)
    tables = {t: new.table(t) for t in changed}
    tables["outcomes"] = applied.selectExpr(*columns)
    write_tables(tables, out, list(c.sources.values()) + [table_path(folder, log)])
    return spark.read.parquet(table_path(out, "outcomes"))


def _job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return run_write(spark, folder, name)

    job.__name__ = name
    job.__doc__ = f"Run the {name} write on the catalog in ``folder``; returns its outcomes."
    return job


ingest_files = _job("ingest_files")
ingest_disks = _job("ingest_disks")
ingest_rams = _job("ingest_rams")
ingest_disk_file_pairs = _job("ingest_disk_file_pairs")
place_files = _job("place_files")
unplace_files = _job("unplace_files")
apply_placement_log = _job("apply_placement_log")
attach_rams = _job("attach_rams")
detach_rams = _job("detach_rams")
apply_attachment_log = _job("apply_attachment_log")
delete_files = _job("delete_files")
delete_disks = _job("delete_disks")
delete_rams = _job("delete_rams")
apply_delete_log = _job("apply_delete_log")

# The writes counted by the status summary, each applied alone.
SUMMARISED = [
    "ingest_files",
    "ingest_disks",
    "ingest_rams",
    "ingest_disk_file_pairs",
    "place_files",
    "unplace_files",
    "attach_rams",
    "detach_rams",
    "delete_files",
    "delete_disks",
    "delete_rams",
]


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """operation, status, requests: outcome counts of each write applied alone."""
    c = read_catalog(spark, folder)
    parts = []
    for name in SUMMARISED:
        log, op, _, _ = WRITES[name]
        _, applied = op(c, read_log(spark, folder, log).drop("requested_at"))
        parts.append(
            applied.groupBy("status").agg(F.count(F.lit(1)).alias("requests")).select(
                F.lit(name).alias("operation"), "status", F.col("requests").cast("bigint")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def placement_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per disk changed by the placement log: free and occupied space before and
    after, and the drift caused by declared sizes that differ from stored ones."""
    c = read_catalog(spark, folder)
    new, applied = placement.apply_placement_log(c, read_log(spark, folder, "placement_requests").drop("requested_at"))
    changed = applied.filter("effective").select("disk_id").distinct()
    sizes = c.files.select("file_id", "size_needed")

    def occupied(links: DataFrame, alias: str) -> DataFrame:
        return (
            links.select("file_id", "disk_id").distinct()
            .join(changed, "disk_id", "left_semi")
            .join(sizes, "file_id")
            .groupBy("disk_id")
            .agg(F.sum("size_needed").alias(alias))
        )

    before = c.disks.select("disk_id", F.col("free_space").alias("free_space_before"))
    after = new.disks.select("disk_id", F.col("free_space").alias("free_space_after"))
    return (
        changed.join(before, "disk_id")
        .join(after, "disk_id")
        .join(occupied(c.file_placements, "occupied_before"), "disk_id", "left")
        .join(occupied(new.file_placements, "occupied_after"), "disk_id", "left")
        .select(
            "disk_id",
            "free_space_before",
            "free_space_after",
            F.coalesce("occupied_before", F.lit(0)).cast("bigint").alias("occupied_before"),
            F.coalesce("occupied_after", F.lit(0)).cast("bigint").alias("occupied_after"),
        )
        .withColumn(
            "drift",
            (F.col("free_space_after") + F.col("occupied_after"))
            - (F.col("free_space_before") + F.col("occupied_before")),
        )
    )


def count_rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the delete log: per entity, requests, distinct keys and matched rows."""
    return deletes.count_rows_by_key(read_catalog(spark, folder), read_log(spark, folder, "delete_requests"))


def delete_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per delete request naming a stored entity: the links its cascade would remove."""
    return deletes.delete_impact(read_catalog(spark, folder), read_log(spark, folder, "delete_requests"))


def _user_requests(spark: SparkSession, folder: str, action: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """The users table, its requests with ``action``, and the paths of both."""
    paths = [table_path(folder, "users"), table_path(folder, "user_requests")]
    users = read_table(spark, paths[0], "users", USERS)
    requests = read_table(spark, paths[1], "user_requests", USER_REQUESTS)
    return users, requests.filter(F.col("action") == action), paths


def insert_rows_checked(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The generic checked insert, on a table that is not the catalog's: users.

    The table's columns, key and rules come from a
    :class:`~diskledger.operators.ingest.TableSpec`. The new users table and the
    outcomes (seq, id, status) are written under ``target``.
    """
    users, requests, paths = _user_requests(spark, folder, "insert")
    spec = ingest.TableSpec(
        columns=["id", "name"],
        key=["id"],
        int32_columns=["id"],
        rules={"name_not_blank": lambda: F.col("name").isNull() | (F.length(F.trim(F.col("name"))) > 0)},
    )
    table, applied = ingest.insert_checked(users, requests, spec)
    out = target or new_location(spark, "insert_rows_checked")
    write_tables({"users": table, "outcomes": applied.select("seq", "id", "status")}, out, paths)
    return spark.read.parquet(table_path(out, "outcomes"))


def delete_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The generic keyed delete, on users: for good, or as a dry run where the request says so.

    The new users table and the outcomes (seq, id, affected_rows) are written
    under ``target``.
    """
    users, requests, paths = _user_requests(spark, folder, "delete")
    table, applied = rows.delete_rows(users, requests, "id")
    out = target or new_location(spark, "delete_rows")
    write_tables({"users": table, "outcomes": applied.select("seq", "id", "affected_rows")}, out, paths)
    return spark.read.parquet(table_path(out, "outcomes"))


def place_unplaced_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every file that is on no disk where there is room for it.

    The new placements and disks are written under ``target`` with the outcomes:
    file_id, size_needed, disk_id (null if no disk has room).
    """
    c = read_catalog(spark, folder)
    new, found = allocation.place_unplaced_files(c)
    out = target or new_location(spark, "place_unplaced_files")
    write_tables({"file_placements": new.file_placements, "disks": new.disks, "outcomes": found}, out, list(c.sources.values()))
    return spark.read.parquet(table_path(out, "outcomes"))


def retire_disks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Move the files off disks that are to be deleted, then delete those disks.

    The new disks and links are written under ``target`` with the moves: file_id,
    disk_id, new_disk_id (null if no other disk can take the file).
    """
    c = read_catalog(spark, folder)
    new, moves = allocation.retire_disks(c, read_log(spark, folder, "delete_requests"))
    out = target or new_location(spark, "retire_disks")
    changed = {t: new.table(t) for t in ("disks", "file_placements", "ram_attachments")}
    write_tables({**changed, "moves": moves.select("file_id", "disk_id", "new_disk_id")}, out, list(c.sources.values()))
    return spark.read.parquet(table_path(out, "moves"))


def disk_fill_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Free space left on every disk after each day of the placement log."""
    c = read_catalog(spark, folder)
    _, applied = placement.apply_placement_log(c, read_log(spark, folder, "placement_requests"))
    return analytics.free_space_by_day(c.disks, applied)


def placement_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each file came to each disk and when it left, by the placement log."""
    c = read_catalog(spark, folder)
    _, applied = placement.apply_placement_log(c, read_log(spark, folder, "placement_requests").drop("requested_at"))
    return request_reports.placement_history(c, applied)


def missing_disk_space(spark: SparkSession, folder: str) -> DataFrame:
    """How much larger each disk would have to be for the placement log to find room."""
    return request_reports.missing_disk_space(read_catalog(spark, folder), read_log(spark, folder, "placement_requests").drop("requested_at"))


def _logs(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_log(spark, folder, n) for n in names}


ALL_LOGS = [
    "file_requests",
    "disk_requests",
    "ram_requests",
    "pair_requests",
    "placement_requests",
    "attach_requests",
    "delete_requests",
]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_logs(spark, folder, ALL_LOGS))


def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_rules(_logs(spark, folder, checks.RULE_LOGS))


def check_int_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_int_range(_logs(spark, folder, ALL_LOGS))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(read_catalog(spark, folder), _logs(spark, folder, checks.RULE_LOGS))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(
        read_catalog(spark, folder), _logs(spark, folder, ["placement_requests", "attach_requests"])
    )


def catalog_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.catalog_integrity_report(read_catalog(spark, folder))


def quarantine_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split every log into valid and quarantined requests, written under ``target``.

    Each log is written once, partitioned by ``valid``: ``valid=true`` holds the
    valid requests, ``valid=false`` the quarantined ones with their reasons, so
    every request lands in exactly one of the two. Returns log, seq, valid,
    reasons read back from the written data.
    """
    out = target or new_location(spark, "quarantine_requests")
    parts = []
    for n in ALL_LOGS:
        path = table_path(out, n)
        checked = checks.with_reasons(n, read_log(spark, folder, n))
        checked.write.mode("errorifexists").partitionBy("valid").parquet(path)
        parts.append(
            spark.read.schema(checked.schema).parquet(path).select(F.lit(n).alias("log"), "seq", F.col("valid").cast("boolean"), "reasons")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def dedupe_deliveries(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every log with one row per seq, in seq order; report repeats and late arrivals."""
    out = target or new_location(spark, "dedupe_deliveries")
    parts = []
    for n in ALL_LOGS:
        log = read_log(spark, folder, n)
        (
            log.dropDuplicates(["seq"])
            .repartitionByRange("seq")
            .sortWithinPartitions("seq")
            .write.mode("errorifexists")
            .parquet(table_path(out, n))
        )
        parts.append(checks.delivery_stats(n, log))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
