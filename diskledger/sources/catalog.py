"""Reading, writing and managing the stored catalog.

A catalog is stored as one Parquet dataset per table under a folder
(``<folder>/<table>.parquet``). Tables are always read with their declared
schema; a dataset whose columns or types differ stops the job with an error
naming the table. Parquet cannot be updated in place, so every write goes to a
new location and a job never overwrites a path it reads.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diskledger.sources.schemas import (
    CATALOG_KEYS,
    CATALOG_SCHEMAS,
    CATALOG_TABLES,
    LOG_SCHEMAS,
    SUMMARY_VIEWS,
)


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables as DataFrames, plus where they were read from."""

    files: DataFrame
    disks: DataFrame
    rams: DataFrame
    file_placements: DataFrame
    ram_attachments: DataFrame
    sources: dict[str, str] = field(default_factory=dict, compare=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in CATALOG_TABLES}

    def with_tables(self, **tables: DataFrame) -> Catalog:
        return replace(self, **tables)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_types(found: T.StructType, declared: T.StructType) -> bool:
    def strip(dt: T.DataType) -> str:
        if isinstance(dt, T.StructType):
            return "struct<" + ",".join(f"{f.name}:{strip(f.dataType)}" for f in dt.fields) + ">"
        return dt.simpleString()

    return [(f.name, strip(f.dataType)) for f in found.fields] == [
        (f.name, strip(f.dataType)) for f in declared.fields
    ]


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one table with its declared schema, refusing a mismatching file."""
    found = spark.read.parquet(path).schema
    if not _same_types(found, schema):
        raise SchemaMismatch(
            f"table {name} at {path} has columns {found.simpleString()}, "
            f"declared {schema.simpleString()}"
        )
    return spark.read.schema(schema).parquet(path)


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the five catalog tables from ``folder``."""
    paths = {t: table_path(folder, t) for t in CATALOG_TABLES}
    dfs = {t: read_table(spark, p, t, CATALOG_SCHEMAS[t]) for t, p in paths.items()}
    return Catalog(**dfs, sources=paths)


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one request log, as received, with its declared schema."""
    return read_table(spark, table_path(folder, name), name, LOG_SCHEMAS[name])


def empty_catalog(spark: SparkSession) -> Catalog:
    dfs = {t: spark.createDataFrame([], CATALOG_SCHEMAS[t]) for t in CATALOG_TABLES}
    return Catalog(**dfs)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, never used output folder for one run of ``job``."""
    return f"{work_root(spark)}/diskledger/{job}/{uuid.uuid4().hex}"


def _normalise(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    return os.path.normpath(p) if "://" not in p else p


def _overlaps(a: str, b: str) -> bool:
    a, b = _normalise(a), _normalise(b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def check_target(target: str, sources: list[str]) -> None:
    """Refuse a target folder that holds, or lies inside, a table the job reads."""
    for src in sources:
        if src and _overlaps(target, src):
            raise ValueError(f"refusing to write to {target}: the job reads {src}")


def write_tables(tables: dict[str, DataFrame], folder: str, sources: list[str] = ()) -> dict[str, str]:
    """Write each table as Parquet under ``folder``; the folder must be new.

    They are written side by side, so that small tables don't leave the cluster idle.
    """
    check_target(folder, list(sources))
    out = {name: table_path(folder, name) for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(out[name], compression="zstd")

    # Each thread gets job properties of its own, as Spark notes there which query a job is part of.
    writes = [(inheritable_thread_target(df.sparkSession)(write), name) for name, df in tables.items()]
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        for done in [pool.submit(*w) for w in writes]:
            done.result()
    return out


def save_catalog(spark: SparkSession, catalog: Catalog, folder: str) -> DataFrame:
    """Persist the catalog under a new folder; returns table_name, row_count."""
    paths = write_tables(catalog.tables(), folder, list(catalog.sources.values()))
    return row_counts(spark, {t: read_table(spark, p, t, CATALOG_SCHEMAS[t]) for t, p in paths.items()})


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count, computed by one Spark job."""
    parts = [
        df.select(F.lit(name).alias("table_name")).groupBy("table_name").count()
        for name, df in tables.items()
    ]
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the five tables with their declared schemas and count their rows."""
    return row_counts(spark, read_catalog(spark, folder).tables())


# --- Catalog tables in a Spark database ------------------------------------


def _qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def create_catalog_tables(spark: SparkSession, database: str, location: str | None = None, buckets: int | None = None) -> None:
    """Create the five tables and two summary views; existing ones are left alone.

    With ``buckets``, files, disks and RAM modules lie in that many buckets of their key, in
    order, so that joins on the key read them where they are instead of shuffling them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    for name, schema in CATALOG_SCHEMAS.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        key = CATALOG_KEYS[name]
        bucketed = f" CLUSTERED BY ({key[0]}) SORTED BY ({key[0]}) INTO {buckets} BUCKETS" if buckets and len(key) == 1 else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(database, name)} ({cols}) USING parquet{bucketed}")
    db = database
    spark.sql(
        f"""CREATE VIEW IF NOT EXISTS {_qualified(db, 'disk_ram_summary')} AS
        SELECT d.disk_id, COALESCE(SUM(r.ram_size), 0) AS entire_disk_ram
        FROM {_qualified(db, 'disks')} d
        LEFT JOIN {_qualified(db, 'ram_attachments')} a ON a.disk_id = d.disk_id
        LEFT JOIN {_qualified(db, 'rams')} r ON r.ram_id = a.ram_id
        GROUP BY d.disk_id"""
    )
    spark.sql(
        f"""CREATE VIEW IF NOT EXISTS {_qualified(db, 'disk_file_summary')} AS
        SELECT d.disk_id, COALESCE(SUM(f.size_needed), 0) AS size_occupied,
               COUNT(f.file_id) AS num_of_files
        FROM {_qualified(db, 'disks')} d
        LEFT JOIN {_qualified(db, 'file_placements')} p ON p.disk_id = d.disk_id
        LEFT JOIN {_qualified(db, 'files')} f ON f.file_id = p.file_id
        GROUP BY d.disk_id"""
    )


def insert_catalog(spark: SparkSession, database: str, catalog: Catalog, buckets: int | None = None) -> None:
    """Append the catalog's rows into the database tables; ``buckets`` as they were created with."""
    for name, df in catalog.tables().items():
        key = CATALOG_KEYS[name]
        if buckets and len(key) == 1:
            df = df.repartition(buckets, key[0])  # one file for each bucket
        df.select(*CATALOG_SCHEMAS[name].fieldNames()).write.insertInto(_qualified(database, name))


def database_catalog(spark: SparkSession, database: str) -> Catalog:
    """The catalog that a database holds."""
    return Catalog(**{t: spark.table(_qualified(database, t)) for t in CATALOG_TABLES})


def clear_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """Empty all five tables (links first, as a cascade would), keeping schemas and views."""
    for name in ["file_placements", "ram_attachments", "files", "disks", "rams"]:
        spark.sql(f"TRUNCATE TABLE {_qualified(database, name)}")
    return row_counts(spark, {t: spark.table(_qualified(database, t)) for t in CATALOG_TABLES})


def _object_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"`{database}`.`{name}`")


def catalog_objects(spark: SparkSession, database: str) -> DataFrame:
    """One row per catalog table and summary view: object_name, present."""
    rows = [(n, _object_exists(spark, database, n)) for n in CATALOG_TABLES + SUMMARY_VIEWS]
    return spark.createDataFrame(rows, "object_name string, present boolean")


def drop_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop both views, then the five tables; objects already gone are skipped."""
    if spark.catalog.databaseExists(database):
        for v in SUMMARY_VIEWS:
            spark.sql(f"DROP VIEW IF EXISTS {_qualified(database, v)}")
        for t in CATALOG_TABLES:
            spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, t)}")
    return catalog_objects(spark, database)


def clear_catalog(spark: SparkSession, catalog: Catalog, folder: str) -> DataFrame:
    """Write the five tables emptied, with unchanged schemas, to a new folder."""
    emptied = {t: df.limit(0) for t, df in catalog.tables().items()}
    paths = write_tables(emptied, folder, list(catalog.sources.values()))
    return row_counts(spark, {t: read_table(spark, p, t, CATALOG_SCHEMAS[t]) for t, p in paths.items()})


def materialize(df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under a new folder in the shared folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and
    computes ``df`` exactly once. The schema is kept, so a table without rows
    (for which a partitioned write leaves no file) reads back as an empty one.
    """
    spark = df.sparkSession
    path = new_location(spark, job)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
