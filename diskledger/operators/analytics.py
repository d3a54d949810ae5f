"""Whole-catalog answers about disks, files and RAM.

Every function answers for all disks (or files, or types) in one Spark job:
aggregate the link tables first (partial aggregation happens map-side, so a
crowded disk costs one pre-combined row per task), then left-join the small
per-key results onto the entity table to fill in defaults. No function
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskledger.sources.catalog import Catalog

DEC = "decimal(38,0)"


def disk_ram_summary(c: Catalog) -> DataFrame:
    """disk_id, entire_disk_ram: RAM attached to each disk, 0 if none."""
    per_disk = (
        c.ram_attachments.join(c.rams.select("ram_id", "ram_size"), "ram_id")
        .groupBy("disk_id")
        .agg(F.sum("ram_size").alias("entire_disk_ram"))
    )
    return c.disks.select("disk_id").join(per_disk, "disk_id", "left").select(
        "disk_id", F.coalesce("entire_disk_ram", F.lit(0)).cast("bigint").alias("entire_disk_ram")
    )


def disk_total_ram(c: Catalog) -> DataFrame:
    """disk_id, total_ram: the same sum under its per-disk answer name."""
    return disk_ram_summary(c).withColumnRenamed("entire_disk_ram", "total_ram")


def _placed_sizes(c: Catalog) -> DataFrame:
    """file_id, disk_id, size_needed for every placement."""
    return c.file_placements.join(c.files.select("file_id", "size_needed"), "file_id")


def disk_file_summary(c: Catalog) -> DataFrame:
    """disk_id, size_occupied, num_of_files, zero for an empty disk."""
    per_disk = _placed_sizes(c).groupBy("disk_id").agg(
        F.sum("size_needed").alias("size_occupied"), F.count(F.lit(1)).alias("num_of_files")
    )
    return c.disks.select("disk_id").join(per_disk, "disk_id", "left").select(
        "disk_id",
        F.coalesce("size_occupied", F.lit(0)).cast("bigint").alias("size_occupied"),
        F.coalesce("num_of_files", F.lit(0)).cast("bigint").alias("num_of_files"),
    )


def _average(size_col: str, count_col: str) -> F.Column:
    return F.coalesce(
        F.try_divide(F.col(size_col).cast("double"), F.col(count_col).cast("double")), F.lit(0.0)
    )


def average_file_size(c: Catalog) -> DataFrame:
    """disk_id, avg_file_size (double), 0.0 for an empty disk."""
    return disk_file_summary(c).select(
        "disk_id", _average("size_occupied", "num_of_files").alias("avg_file_size")
    )


def cost_for_type(c: Catalog) -> DataFrame:
    """file_type, total_cost: size times the holding disk's cost, over every replica.

    Sizes are summed per (type, disk) before the multiplication, so the join
    with ``disks`` sees one row per type and disk rather than one per replica.
    """
    per_type_disk = (
        c.file_placements.join(c.files.select("file_id", "file_type", "size_needed"), "file_id")
        .groupBy("file_type", "disk_id")
        .agg(F.sum("size_needed").alias("bytes"))
    )
    costed = (
        per_type_disk.join(c.disks.select("disk_id", "cost_per_byte"), "disk_id")
        .groupBy("file_type")
        .agg(F.sum(F.col("bytes").cast(DEC) * F.col("cost_per_byte").cast(DEC)).alias("total_cost"))
    )
    types = c.files.select("file_type").distinct()
    return types.join(costed, "file_type", "left").select(
        "file_type", F.coalesce("total_cost", F.lit(0).cast(DEC)).cast(DEC).alias("total_cost")
    )


def cost_per_disk(c: Catalog) -> DataFrame:
    """disk_id, storage_cost: bytes on the disk times its cost per byte, exact."""
    return (
        disk_file_summary(c)
        .join(c.disks.select("disk_id", "cost_per_byte"), "disk_id")
        .select(
            "disk_id",
            (F.col("size_occupied").cast(DEC) * F.col("cost_per_byte").cast(DEC)).cast(DEC).alias("storage_cost"),
        )
    )


def _attached_ram(c: Catalog) -> DataFrame:
    """disk_id, total_ram, is_exclusive for disks with at least one attachment.

    Attachments are summed per disk and maker first, so the join with ``disks``
    sees a few rows of a crowded disk and not each of its modules.
    """
    return (
        c.ram_attachments.join(c.rams, "ram_id")
        .groupBy("disk_id", "company")
        .agg(F.sum("ram_size").alias("ram"))
        .join(c.disks.select("disk_id", "manufacturing_company"), "disk_id")
        .groupBy("disk_id")
        .agg(
            F.sum("ram").alias("total_ram"),
            F.bool_and(F.col("company") == F.col("manufacturing_company")).alias("is_exclusive"),
        )
    )


def company_exclusive(c: Catalog) -> DataFrame:
    """disk_id, is_exclusive: all attached RAM is from the disk's maker (true when none)."""
    return c.disks.select("disk_id").join(_attached_ram(c), "disk_id", "left").select(
        "disk_id", F.coalesce("is_exclusive", F.lit(True)).alias("is_exclusive")
    )


def replica_counts(file_placements: DataFrame) -> DataFrame:
    """file_id, replicas for every placed file."""
    return file_placements.groupBy("file_id").agg(F.count(F.lit(1)).alias("replicas"))


def conflicting_disks(c: Catalog) -> DataFrame:
    """disk_id of every disk holding a file that is also on another disk."""
    shared = replica_counts(c.file_placements).filter(F.col("replicas") >= 2).select("file_id")
    return c.file_placements.join(shared, "file_id", "left_semi").select("disk_id").distinct()


def disk_report(c: Catalog) -> DataFrame:
    """One combined health row per disk.

    Placements are joined to files once, carrying each file's replica count, so
    bytes, file count and the sharing flag come from a single aggregation.
    """
    files_ext = c.files.select("file_id", "size_needed").join(
        replica_counts(c.file_placements), "file_id"
    )
    per_disk = (
        c.file_placements.join(files_ext, "file_id")
        .groupBy("disk_id")
        .agg(
            F.sum("size_needed").alias("size_occupied"),
            F.count(F.lit(1)).alias("num_of_files"),
            F.max(F.col("replicas") >= 2).alias("is_conflicting"),
        )
    )
    return (
        c.disks.select("disk_id", "manufacturing_company", "free_space")
        .join(per_disk, "disk_id", "left")
        .join(_attached_ram(c), "disk_id", "left")
        .select(
            "disk_id",
            "manufacturing_company",
            "free_space",
            F.coalesce("size_occupied", F.lit(0)).cast("bigint").alias("size_occupied"),
            F.coalesce("num_of_files", F.lit(0)).cast("bigint").alias("num_of_files"),
            _average("size_occupied", "num_of_files").alias("avg_file_size"),
            F.coalesce("total_ram", F.lit(0)).cast("bigint").alias("total_ram"),
            F.coalesce("is_exclusive", F.lit(True)).alias("is_exclusive"),
            F.coalesce("is_conflicting", F.lit(False)).alias("is_conflicting"),
        )
    )


def replication_histogram(c: Catalog) -> DataFrame:
    """replicas, files, total_bytes: files grouped by their number of copies."""
    per_file = c.files.select("file_id", "size_needed").join(
        replica_counts(c.file_placements), "file_id", "left"
    )
    return (
        per_file.withColumn("replicas", F.coalesce("replicas", F.lit(0)).cast("bigint"))
        .groupBy("replicas")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_needed").cast("bigint").alias("total_bytes"))
    )


def unplaced_files(c: Catalog) -> DataFrame:
    """Files stored on no disk, as stored."""
    return c.files.join(c.file_placements.select("file_id"), "file_id", "left_anti").select(
        "file_id", "file_type", "size_needed"
    )


def type_summary(c: Catalog) -> DataFrame:
    """Per file type: files, total_bytes, placed_files, replicas, stored_bytes."""
    per_file = c.files.join(replica_counts(c.file_placements), "file_id", "left").withColumn(
        "replicas", F.coalesce("replicas", F.lit(0))
    )
    return per_file.groupBy("file_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_needed").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("replicas") > 0).cast("bigint").alias("placed_files"),
        F.sum("replicas").cast("bigint").alias("replicas"),
        F.sum(F.col("replicas") * F.col("size_needed")).cast("bigint").alias("stored_bytes"),
    )


PAIRS_OF_A_TASK = 2_000_000


def disk_pair_overlap(c: Catalog) -> DataFrame:
    """disk_a < disk_b, shared_files: disk pairs holding common files.

    A sparse co-occurrence count: placements self-joined on file_id. The output
    is the pair table itself, so every emitted pair is part of the answer's
    support; a file on k disks contributes k*(k-1)/2 partial counts, combined
    map-side before the shuffle by pair.
    """
    # A file's few links become many pairs, so the tasks are as many as the pairs need.
    held = c.file_placements.groupBy("file_id").agg(F.count(F.lit(1)).alias("disks"))
    pairs = held.agg(F.sum(F.col("disks").cast("double") * (F.col("disks") - 1) / 2)).first()[0] or 0
    tasks = max(int(c.file_placements.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(pairs / PAIRS_OF_A_TASK) + 1)
    # A repeated link counts once. Deduplicating after a shuffle by file_id
    # leaves the links partitioned as the self-join needs them.
    links = c.file_placements.select("file_id", "disk_id").repartition(tasks, "file_id").dropDuplicates()
    a = links.select("file_id", F.col("disk_id").alias("disk_a"))
    b = links.select("file_id", F.col("disk_id").alias("disk_b"))
    return (
        a.join(b, "file_id")
        .filter(F.col("disk_a") < F.col("disk_b"))
        .groupBy("disk_a", "disk_b")
        .agg(F.count(F.lit(1)).alias("shared_files"))
    )


# --- Lookups by many keys at once -------------------------------------------


def _lookup(keys: DataFrame, table: DataFrame, key: str, cols: list[str]) -> DataFrame:
    distinct_keys = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    found = table.select(key, *cols).withColumn("found", F.lit(True))
    return distinct_keys.join(found, key, "left").select(
        key, F.coalesce("found", F.lit(False)).alias("found"), *cols
    )


def get_files(c: Catalog, keys: DataFrame) -> DataFrame:
    """file_id, found, file_type, size_needed for each distinct requested file_id."""
    return _lookup(keys, c.files, "file_id", ["file_type", "size_needed"])


def get_disks(c: Catalog, keys: DataFrame) -> DataFrame:
    """disk_id, found and the stored disk columns for each distinct requested disk_id."""
    return _lookup(
        keys, c.disks, "disk_id", ["manufacturing_company", "speed", "free_space", "cost_per_byte"]
    )


def get_rams(c: Catalog, keys: DataFrame) -> DataFrame:
    """ram_id, found, ram_size, company for each distinct requested ram_id."""
    return _lookup(keys, c.rams, "ram_id", ["ram_size", "company"])


def disk_answers_by_key(c: Catalog, keys: DataFrame) -> DataFrame:
    """Average file size, total RAM and exclusivity for requested disks.

    Requested ids are restricted to the catalog before any aggregation, so the
    work grows with the keys, not the whole link tables, when keys are few.
    A key missing from the catalog gets 0.0, 0 and false.
    """
    wanted = keys.select("disk_id").filter(F.col("disk_id").isNotNull()).distinct()
    sub = c.with_tables(
        disks=c.disks.join(wanted, "disk_id", "left_semi"),
        file_placements=c.file_placements.join(wanted, "disk_id", "left_semi"),
        ram_attachments=c.ram_attachments.join(wanted, "disk_id", "left_semi"),
    )
    report = average_file_size(sub).join(_attached_ram(sub), "disk_id", "left").select(
        "disk_id",
        F.lit(True).alias("found"),
        "avg_file_size",
        "total_ram",
        F.coalesce("is_exclusive", F.lit(True)).alias("is_exclusive"),
    )
    return wanted.join(report, "disk_id", "left").select(
        "disk_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.coalesce("avg_file_size", F.lit(0.0)).alias("avg_file_size"),
        F.coalesce("total_ram", F.lit(0)).cast("bigint").alias("total_ram"),
        F.coalesce("is_exclusive", F.lit(False)).alias("is_exclusive"),
    )


def last_copies_at_risk(c: Catalog, requests: DataFrame) -> DataFrame:
    """Placed files whose every disk is named by a disk delete request, with their number of copies."""
    doomed = requests.filter(F.col("entity") == "disk").select(F.col("entity_id").alias("disk_id")).distinct()
    copies = (
        c.file_placements.select("file_id", "disk_id").dropDuplicates()
        .join(doomed.withColumn("_doomed", F.lit(True)), "disk_id", "left")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("_doomed").alias("_doomed"))
        .filter(F.col("copies") == F.col("_doomed"))
    )
    return c.files.join(copies, "file_id").select("file_id", "file_type", "size_needed", "copies")


def free_space_by_day(disks: DataFrame, applied: DataFrame) -> DataFrame:
    """disk_id, day, free_space_left: each disk's balance after each day of an applied placement log.

    The days are read to the driver, one row for each, to give every disk a row
    per day without joining the two.
    """
    by_day = applied.withColumn("day", F.to_date("requested_at"))
    days = [F.lit(r.day) for r in by_day.select("day").distinct().orderBy("day").collect() if r.day]
    freed = by_day.groupBy("disk_id", "day").agg(F.sum("freed").alias("freed"))
    so_far = Window.partitionBy("disk_id").orderBy("day")
    return (
        disks.select("disk_id", "free_space", F.explode(F.array(*days).cast("array<date>")).alias("day"))
        .join(freed, ["disk_id", "day"], "left")
        .select("disk_id", "day", (F.col("free_space") + F.coalesce(F.sum("freed").over(so_far), F.lit(0))).alias("free_space_left"))
    )


def disk_failure_impact(c: Catalog) -> DataFrame:
    """What each disk's failure alone would lose, and which disk would then hold the most last copies.

    Returns disk_id, files_lost and bytes_lost (files with no other copy),
    files_exposed and bytes_exposed (files with one other copy), and next_disk_id,
    the disk with most bytes of the exposed files; null if there are none.
    """
    # The lowest and highest disk tell both copies of a file, so no list of disks is gathered.
    held = c.file_placements.groupBy("file_id").agg(F.min("disk_id").alias("a"), F.max("disk_id").alias("b"), F.count_distinct("disk_id").alias("n"))
    sized = held.filter("n <= 2").join(c.files.select("file_id", "size_needed"), "file_id")
    # Each copy with the disk of the other one, if there is one.
    copies = F.expr("""inline(if(n = 2,
        array(named_struct('disk_id', a, 'other', b), named_struct('disk_id', b, 'other', a)),
        array(named_struct('disk_id', a, 'other', CAST(NULL AS BIGINT)))))""")
    shared = (
        sized.select("size_needed", copies)
        .groupBy("disk_id", "other")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_needed").alias("bytes"))
    )
    lost, exposed = F.col("other").isNull(), F.col("other").isNotNull()
    per_disk = shared.groupBy("disk_id").agg(
        *(F.sum(F.when(kind, F.col(of))).alias(f"{of}_{name}") for name, kind in (("lost", lost), ("exposed", exposed)) for of in ("files", "bytes")),
        F.min(F.when(exposed, F.struct((-F.col("bytes")).alias("less"), "other"))).alias("next"),
    )
    counts = ["files_lost", "bytes_lost", "files_exposed", "bytes_exposed"]
    return c.disks.select("disk_id").join(per_disk, "disk_id", "left").select(
        "disk_id", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counts), F.col("next.other").alias("next_disk_id")
    )
