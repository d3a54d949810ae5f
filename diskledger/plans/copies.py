"""Copies of the catalog that take over what each night changes.

A copy holds every table in ranges of its first key. Taking over changes rewrites
only the ranges that have a changed key; all others stay in the files they are in.
Nothing is overwritten: new ranges go to new folders, and a list, written last,
says where each range of every table is. A run that stops before that leaves the
copy as it was, and changes that are taken over twice change nothing the second
time. One run at a time may write to a copy.

Rows are checked in the pass that writes them, so no second scan is needed to know
whether they keep the catalog's rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from diskledger.operators.checks import row_faults
from diskledger.operators.rows import table_changes
from diskledger.plans.nightly import run_nightly
from diskledger.sources.catalog import Catalog, new_location, read_catalog, write_tables
from diskledger.sources.schemas import CATALOG_KEYS, CATALOG_SCHEMAS, CATALOG_TABLES

KEYS_PER_RANGE = 1_000_000
_RANGES = "version int, width long, table_name string, key_range long, path string, row_count long"
_TAKEN_OVER = "table_name string, row_count long, ranges int, rewritten int, written_rows long, not_null long, int_range long, rules long"


def _ranges(spark: SparkSession, copy: str) -> list[Row]:
    """The list written last: one row for each range of each table."""
    try:
        listed = spark.read.schema(_RANGES).parquet(f"{copy.rstrip('/')}/versions/*")
    except AnalysisException:  # nothing is copied yet
        return []
    last = listed.agg(F.max("version")).first()[0]
    return listed.filter(F.col("version") == last).collect()


def _read(spark: SparkSession, table: str, ranges: list[Row]) -> DataFrame:
    schema = CATALOG_SCHEMAS[table]
    if not ranges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(r["path"] for r in ranges))


def copied_catalog(spark: SparkSession, copy: str) -> Catalog:
    """The catalog as the copy has it; without any tables taken over, an empty one."""
    ranges = _ranges(spark, copy)
    return Catalog(**{t: _read(spark, t, [r for r in ranges if r["table_name"] == t]) for t in CATALOG_TABLES})


def _taken_over(stored: DataFrame, changes: DataFrame, table: str, width: int) -> DataFrame:
    """The rows of ``stored`` after ``changes``, with their ``key_range``.

    Both meet by range, which is also how they are written, so each row is shuffled once. A
    task holds whole ranges, in the order of their keys.
    """
    keys, names = CATALOG_KEYS[table], CATALOG_SCHEMAS[table].fieldNames()
    rows = stored.withColumn("change", F.lit(None).cast("string")).unionByName(changes.select(*names, "change"))
    return (
        rows.withColumn("key_range", F.expr(f"{keys[0]} DIV {width}"))
        .repartition("key_range")
        .withColumn("_changes", F.count("change").over(Window.partitionBy("key_range", *keys)))
        .filter("change != 'removed' OR _changes = 0")
        .select(*names, "key_range")
    )


def _write(rows: DataFrame, table: str, folder: str) -> tuple[dict[int, int], dict[str, int]]:
    """Write ``rows`` by ranges; returns the rows in each range and the faults found on the way."""
    found = Observation()
    counts = [F.count_if(fault).alias(name) for name, fault in row_faults(table).items()]
    rows.observe(found, *counts).write.partitionBy("key_range").parquet(folder, compression="zstd")
    written = rows.sparkSession.read.schema("key_range long").parquet(folder).groupBy("key_range").count()
    return {r["key_range"]: r["count"] for r in written.collect()}, found.get


def take_over(spark: SparkSession, copy: str, changes: dict[str, DataFrame], width: int = KEYS_PER_RANGE) -> DataFrame:
    """Bring the copy up to date with ``changes``, as :func:`~diskledger.operators.rows.table_changes` gives them.

    ``width`` is how many key values a range spans; it is settled by the first call for a
    copy. Returns one row per table: its rows and ranges, how many ranges and rows were
    written, and how many of these rows lack a value (not_null), exceed 32 bits
    (int_range) or break a value rule (rules).
    """
    copy = copy.rstrip("/")
    before = _ranges(spark, copy)
    version, width = (before[0]["version"] + 1, before[0]["width"]) if before else (0, width)
    listed, report = [], []
    for table in CATALOG_TABLES:
        own = {r["key_range"]: r for r in before if r["table_name"] == table}
        written, faults = {}, {}
        if table in changes:
            key_range = F.expr(f"{CATALOG_KEYS[table][0]} DIV {width}")
            touched = {r[0] for r in changes[table].select(key_range).distinct().collect()}
            if touched:
                stored = _read(spark, table, [r for k, r in own.items() if k in touched])
                folder = f"{copy}/{table}/{uuid.uuid4().hex}"
                written, faults = _write(_taken_over(stored, changes[table], table, width), table, folder)
                own = {k: r for k, r in own.items() if k not in touched}
        kept = [(k, r["path"], r["row_count"]) for k, r in own.items()]
        ranges = kept + [(k, f"{folder}/key_range={k}", n) for k, n in written.items()]
        listed += [(version, width, table, *r) for r in ranges]
        held = sum(n for _, _, n in ranges)
        report.append((table, held, len(ranges), len(written), sum(written.values()), *(faults.get(f, 0) for f in ("not_null", "int_range", "rules"))))
    # One file, which appears whole or not at all.
    spark.createDataFrame(listed, _RANGES).coalesce(1).write.parquet(f"{copy}/versions/{version:06d}-{uuid.uuid4().hex}")
    return spark.createDataFrame(report, _TAKEN_OVER)


def copy_after_night(spark: SparkSession, folder: str, copy: str | None = None, width: int = KEYS_PER_RANGE) -> DataFrame:
    """Copy the catalog in ``folder``, apply the nightly update to it, and let the copy take over what changed.

    Returns what :func:`take_over` says of the night. The copy is under ``copy``.
    """
    copy = copy or new_location(spark, "catalog_copy")
    before = read_catalog(spark, folder)
    after, _ = run_nightly(spark, folder, new_location(spark, "catalog_copy_update"))
    take_over(spark, copy, {t: df.withColumn("change", F.lit("added")) for t, df in before.tables().items()}, width)
    compared = {t: table_changes(before.table(t), after.table(t), CATALOG_KEYS[t]) for t in CATALOG_TABLES}
    paths = write_tables(compared, new_location(spark, "catalog_copy_changes"))
    return take_over(spark, copy, {t: spark.read.schema(compared[t].schema).parquet(p) for t, p in paths.items()})
