"""Keyed deletes with cascades and refunds, applied in seq order.

A disk or RAM delete succeeds for the first request naming a stored row; the
rest get NOT_EXISTS. A file delete is refused (BAD_PARAMS) while the file is
on some disk and the declared size is null or negative; otherwise it refunds
the declared size to every disk still holding the file and removes it.

Disk deletes change which placements exist, so they interact with file
deletes. Both are resolved without replaying the log: a disk is deleted at a
known seq t_d, so a file is unplaced from the seq at which its last disk goes
(T_f, the max t_d over its disks, infinite if one survives). The request that
deletes file f is the first one whose declared size is valid or whose seq is
past T_f. Every step is a join or a hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskledger.functions.rules import one_row_per_seq
from diskledger.sources.catalog import Catalog, materialize
from diskledger.sources.schemas import BAD_PARAMS, NOT_EXISTS, OK

NEVER = 2**63 - 1


def _first_hit(req: DataFrame, entity: str, table: DataFrame, key: str) -> DataFrame:
    """key, _t: the seq of the first request deleting each stored row."""
    return (
        req.filter(F.col("entity") == entity)
        .join(table.select(F.col(key).alias("entity_id")), "entity_id", "left_semi")
        .groupBy("entity_id")
        .agg(F.min("seq").alias("_t"))
        .withColumnRenamed("entity_id", key)
    )


def apply_delete_log(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """Apply file, disk and RAM deletes in seq order.

    Returns the new catalog and one row per distinct seq with the request's
    columns and ``status``.
    """
    req = one_row_per_seq(requests)
    # The per-entity decisions are at most one row per delete request; each is
    # written once, since every output table and the outcomes read them.
    disk_del = materialize(_first_hit(req, "disk", c.disks, "disk_id"), "delete-disks")
    ram_del = materialize(_first_hit(req, "ram", c.rams, "ram_id"), "delete-rams")

    file_req = req.filter(F.col("entity") == "file")
    # The stored files that a request names; what follows needs no others.
    named = materialize(c.files.select(F.col("file_id").alias("entity_id")).join(file_req, "entity_id", "left_semi"), "delete-named")
    file_req = file_req.join(named, "entity_id", "left_semi")
    size_ok = F.col("size").isNotNull() & (F.col("size") >= 0)
    # Only a request without a valid size asks whether its file is on a disk. These are
    # written first, so that Spark knows if they are few enough to spare shuffling all placements.
    unsized = file_req.filter(~size_ok).select(F.col("entity_id").alias("file_id")).distinct()
    unsized = materialize(unsized, "delete-unsized")
    # T_f: seq after which the file is on no disk (-1 if never placed, NEVER if a disk survives).
    last_disk_gone = (
        c.file_placements.join(unsized, "file_id", "left_semi")
        .join(disk_del, "disk_id", "left")
        .groupBy("file_id")
        .agg(F.max(F.coalesce(F.col("_t"), F.lit(NEVER))).alias("_gone"))
    )
    file_del = (
        file_req.withColumnRenamed("entity_id", "file_id")
        .join(last_disk_gone, "file_id", "left")
        .withColumn("_gone", F.coalesce("_gone", F.lit(-1)))
        .filter(size_ok | (F.col("seq") > F.col("_gone")))
        .groupBy("file_id")
        .agg(F.min_by(F.struct("seq", "size"), F.col("seq")).alias("_d"))
        .select("file_id", F.col("_d.seq").alias("_t"), F.col("_d.size").alias("_size"))
    )
    file_del = materialize(file_del, "delete-files")

    file_state = named.select(F.col("entity_id").alias("_fid"), F.lit(True).alias("_stored")).join(
        file_del.withColumnRenamed("file_id", "_fid"), "_fid", "left"
    )
    applied = (
        req.join(
            disk_del.select(F.col("disk_id").alias("_k"), F.col("_t").alias("_td")),
            (F.col("entity") == "disk") & (F.col("entity_id") == F.col("_k")),
            "left",
        )
        .drop("_k")
        .join(
            ram_del.select(F.col("ram_id").alias("_k"), F.col("_t").alias("_tr")),
            (F.col("entity") == "ram") & (F.col("entity_id") == F.col("_k")),
            "left",
        )
        .drop("_k")
        .join(file_state, (F.col("entity") == "file") & (F.col("entity_id") == F.col("_fid")), "left")
        .withColumn(
            "status",
            F.when(F.col("entity") == "disk", F.when(F.col("seq") == F.col("_td"), F.lit(OK)).otherwise(F.lit(NOT_EXISTS)))
            .when(F.col("entity") == "ram", F.when(F.col("seq") == F.col("_tr"), F.lit(OK)).otherwise(F.lit(NOT_EXISTS)))
            .when(
                F.coalesce(F.col("_stored"), F.lit(False))
                & (F.col("_t").isNull() | (F.col("seq") < F.col("_t"))),
                F.lit(BAD_PARAMS),
            )
            .otherwise(F.lit(OK)),
        )
        .select(*req.columns, "status")
    )

    surviving_pl = c.file_placements.join(disk_del.select("disk_id"), "disk_id", "left_anti")
    # A link counts once even if the stored table repeats it.
    refunds = (
        surviving_pl.join(file_del, "file_id")
        .dropDuplicates(["file_id", "disk_id"])
        .groupBy("disk_id")
        .agg(F.sum("_size").alias("_refund"))
    )
    disks = (
        c.disks.join(disk_del.select("disk_id"), "disk_id", "left_anti")
        .join(refunds, "disk_id", "left")
        .withColumn("free_space", F.col("free_space") + F.coalesce("_refund", F.lit(0)))
        .select(*c.disks.columns)
    )
    new = c.with_tables(
        files=c.files.join(file_del.select("file_id"), "file_id", "left_anti"),
        disks=disks,
        rams=c.rams.join(ram_del.select("ram_id"), "ram_id", "left_anti"),
        file_placements=surviving_pl.join(file_del.select("file_id"), "file_id", "left_anti").select(
            "file_id", "disk_id"
        ),
        ram_attachments=c.ram_attachments.join(ram_del.select("ram_id"), "ram_id", "left_anti")
        .join(disk_del.select("disk_id"), "disk_id", "left_anti")
        .select("ram_id", "disk_id"),
    )
    return new, applied


def delete_files(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """File deletes only: refund declared sizes, drop the files and their placements."""
    return apply_delete_log(c, requests.filter(F.col("entity") == "file"))


def delete_disks(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """Disk deletes only: drop the disks with their placements and attachments."""
    return apply_delete_log(c, requests.filter(F.col("entity") == "disk"))


def delete_rams(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """RAM deletes only: drop the modules with their attachments."""
    return apply_delete_log(c, requests.filter(F.col("entity") == "ram"))


def count_rows_by_key(c: Catalog, requests: DataFrame) -> DataFrame:
    """Dry run: entity, requests, distinct_keys, matched_rows; nothing changes."""
    req = one_row_per_seq(requests).filter(F.col("entity_id").isNotNull())
    per_entity = req.groupBy("entity").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("entity_id").alias("distinct_keys")
    )
    keys = req.select("entity", "entity_id").distinct()
    tables = (
        c.files.select(F.lit("file").alias("entity"), F.col("file_id").alias("entity_id"))
        .unionByName(c.disks.select(F.lit("disk").alias("entity"), F.col("disk_id").alias("entity_id")))
        .unionByName(c.rams.select(F.lit("ram").alias("entity"), F.col("ram_id").alias("entity_id")))
    )
    matched = tables.join(keys, ["entity", "entity_id"], "left_semi").groupBy("entity").agg(
        F.count(F.lit(1)).alias("matched_rows")
    )
    spark = requests.sparkSession
    entities = spark.createDataFrame([("file",), ("disk",), ("ram",)], "entity string")
    return (
        entities.join(per_entity, "entity", "left")
        .join(matched, "entity", "left")
        .select(
            "entity",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        )
    )


def delete_impact(c: Catalog, requests: DataFrame) -> DataFrame:
    """Per delete request naming a stored entity: placements and attachments its cascade removes."""
    req = one_row_per_seq(requests).select("seq", "entity", "entity_id")

    def links_of(links: DataFrame, key: str, entity: str) -> DataFrame:
        """Number of links of each entity that a request names."""
        named = req.filter(F.col("entity") == entity).select(F.col("entity_id").alias(key)).distinct()
        return links.join(named, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    pl_file = links_of(c.file_placements, "file_id", "file")
    pl_disk = links_of(c.file_placements, "disk_id", "disk")
    at_ram = links_of(c.ram_attachments, "ram_id", "ram")
    at_disk = links_of(c.ram_attachments, "disk_id", "disk")
    files = c.files.select(F.col("file_id").alias("entity_id")).join(
        pl_file.withColumnRenamed("file_id", "entity_id"), "entity_id", "left"
    ).select(F.lit("file").alias("entity"), "entity_id", F.col("n").alias("placements"), F.lit(0).alias("attachments"))
    disks = (
        c.disks.select(F.col("disk_id").alias("entity_id"))
        .join(pl_disk.withColumnRenamed("disk_id", "entity_id"), "entity_id", "left")
        .withColumnRenamed("n", "placements")
        .join(at_disk.withColumnRenamed("disk_id", "entity_id"), "entity_id", "left")
        .select(F.lit("disk").alias("entity"), "entity_id", "placements", F.col("n").alias("attachments"))
    )
    rams = c.rams.select(F.col("ram_id").alias("entity_id")).join(
        at_ram.withColumnRenamed("ram_id", "entity_id"), "entity_id", "left"
    ).select(F.lit("ram").alias("entity"), "entity_id", F.lit(0).alias("placements"), F.col("n").alias("attachments"))
    impact = files.unionByName(disks).unionByName(rams)
    return req.join(impact, ["entity", "entity_id"]).select(
        "seq",
        "entity",
        "entity_id",
        F.coalesce("placements", F.lit(0)).cast("bigint").alias("placements"),
        F.coalesce("attachments", F.lit(0)).cast("bigint").alias("attachments"),
    )
