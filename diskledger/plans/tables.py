"""Catalog management jobs: load, save, clear and drop the five tables.

Parquet folders are immutable inputs here: save and clear write to a new
folder under the cluster's shared folder, and never over a path they read.
In a Spark database the catalog is five managed tables and the two summary views.
Views are dropped before the tables they read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskledger.operators import analytics
from diskledger.sources import catalog as store
from diskledger.sources.schemas import CATALOG_TABLES, SUMMARY_VIEWS


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, row_count for the five tables read with their declared schemas."""
    return store.load_catalog(spark, folder)


def save_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Persist the catalog to ``target`` (default: a new folder); returns rows written."""
    c = store.read_catalog(spark, folder)
    return store.save_catalog(spark, c, target or store.new_location(spark, "save_catalog"))


def clear_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five tables emptied, schemas unchanged; returns their row counts (0)."""
    c = store.read_catalog(spark, folder)
    return store.clear_catalog(spark, c, target or store.new_location(spark, "clear_catalog"))


@contextmanager
def _database(spark: SparkSession, name: str | None, buckets: int | None = None) -> Iterator[str]:
    """The named database, or a new one that is gone afterwards."""
    if name is not None:
        yield name
        return
    own = f"diskledger_{uuid.uuid4().hex[:12]}"
    store.create_catalog_tables(spark, own, store.new_location(spark, "database"), buckets)
    try:
        yield own
    finally:
        store.drop_catalog_tables(spark, own)
        spark.sql(f"DROP DATABASE `{own}`")


def drop_catalog(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """object_name, present for the five tables and two views after dropping them.

    Without ``database`` the job drops the empty tables of a database of its own.
    """
    with _database(spark, database) as name:
        return store.drop_catalog_tables(spark, name)


def catalog_in_database(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """stage, object_name, row_count: the catalog's life in a database.

    Creates the tables and views, fills them from ``folder``, creates them again
    (which changes nothing) and clears them, counting every object's rows after
    each stage. Without ``database`` the job works in one of its own.
    """
    c = store.read_catalog(spark, folder)
    counts = []

    def count(stage: str) -> None:
        objects = {n: spark.table(f"`{name}`.`{n}`") for n in [*CATALOG_TABLES, *SUMMARY_VIEWS]}
        counts.extend((stage, r.table_name, r.row_count) for r in store.row_counts(spark, objects).collect())

    with _database(spark, database) as name:
        store.create_catalog_tables(spark, name)
        count("created")
        store.insert_catalog(spark, name, c)
        count("filled")
        store.create_catalog_tables(spark, name)
        count("created_again")
        store.clear_catalog_tables(spark, name)
        count("cleared")
    return spark.createDataFrame(counts, "stage string, object_name string, row_count long")


def lookups_in_database(spark: SparkSession, folder: str, database: str | None = None, buckets: int = 64) -> DataFrame:
    """entity, id, found: all files, disks and RAM modules that link requests name, looked up in a database.

    The database's tables lie in ``buckets`` by key. Once filled, they answer any number of
    lookups without being shuffled again; only the keys are. Without ``database``
    the job fills one of its own, else it reads the named one as it is.
    """
    placements, attachments = (store.read_log(spark, folder, log) for log in ("placement_requests", "attach_requests"))

    def look_up(name: str) -> DataFrame:
        c = store.database_catalog(spark, name)
        found = [
            ("file", analytics.get_files(c, placements), "file_id"),
            ("disk", analytics.get_disks(c, placements.select("disk_id").unionByName(attachments.select("disk_id"))), "disk_id"),
            ("ram", analytics.get_rams(c, attachments), "ram_id"),
        ]
        parts = [part.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "found") for entity, part, key in found]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    if database is not None:
        return look_up(database)
    with _database(spark, None, buckets) as name:
        store.insert_catalog(spark, name, store.read_catalog(spark, folder), buckets)
        return store.materialize(look_up(name), "lookups_in_database")
