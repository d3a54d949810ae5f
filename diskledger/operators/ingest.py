"""Constraint-checked bulk inserts with a status per request.

Requests apply as if one at a time in ascending ``seq``; rows with equal
``seq`` are one request. A rejected request changes nothing, so only the
first *valid* request for a key can insert it. That makes single-key inserts
order-free to compute: validate every row, take the lowest valid ``seq`` per
key (a hash aggregation, combined map-side, so a hot key costs one partial row
per task), and compare.

The paired insert (a disk and a file, both or neither) conflicts on two keys
at once; see :func:`ingest_disk_file_pairs`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskledger.functions.rules import RULES_BY_COLUMN, all_of, any_of, fits_int32, one_row_per_seq, rule_holds
from diskledger.operators.components import disk_replica_groups
from diskledger.sources.catalog import Catalog, materialize
from diskledger.sources.schemas import ALREADY_EXISTS, BAD_PARAMS, CATALOG_SCHEMAS, ERROR, OK

# Pairs that conflict are replayed in Python workers; executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLAYED = 1_000_000
_CANDIDATE = "seq long, d long, f long, task long"


@dataclass(frozen=True)
class TableSpec:
    """What a checked insert needs to know about its target table.

    ``rules`` maps a rule name to a predicate over the request row that must
    hold (a null value should make it pass; nulls are checked separately).
    ``int32_columns`` are integer columns stored in 32 bits.
    """

    columns: list[str]
    key: list[str]
    int32_columns: list[str] = field(default_factory=list)
    rules: dict[str, Callable[[], Column]] = field(default_factory=dict)


def _catalog_spec(table: str, key: str) -> TableSpec:
    schema = CATALOG_SCHEMAS[table]
    cols = schema.fieldNames()
    ints = [f.name for f in schema.fields if f.dataType.simpleString() == "bigint"]
    rules = {}
    for c in cols:
        if c in RULES_BY_COLUMN:
            name, op = RULES_BY_COLUMN[c]
            rules[name] = (lambda c=c, op=op: rule_holds(F.col(c), op))
    return TableSpec(columns=cols, key=[key], int32_columns=ints, rules=rules)


FILES_SPEC = _catalog_spec("files", "file_id")
DISKS_SPEC = _catalog_spec("disks", "disk_id")
RAMS_SPEC = _catalog_spec("rams", "ram_id")


def precheck_status(spec: TableSpec) -> Column:
    """ERROR for a number outside 32 bits, BAD_PARAMS for a null or broken rule, else null."""
    out_of_range = ~all_of([fits_int32(F.col(c)) for c in spec.int32_columns])
    missing = any_of([F.col(c).isNull() for c in spec.columns])
    broken = ~all_of([r() for r in spec.rules.values()])
    return F.when(out_of_range, F.lit(ERROR)).when(missing | broken, F.lit(BAD_PARAMS))


def insert_checked(stored: DataFrame, requests: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Validated bulk insert of ``requests`` into ``stored``.

    Returns (new_table, applied): ``applied`` is one row per distinct seq with
    the request's columns and ``status``; new_table is the stored rows plus the
    columns of every OK request.
    """
    req = one_row_per_seq(requests).withColumn("_pre", precheck_status(spec))
    first_valid = req.filter(F.col("_pre").isNull()).groupBy(*spec.key).agg(F.min("seq").alias("_first"))
    first_new = first_valid.join(stored.select(*spec.key), spec.key, "left_anti")
    applied = (
        req.join(first_new, spec.key, "left")
        .withColumn(
            "status",
            F.coalesce(
                F.col("_pre"),
                F.when(F.col("seq") == F.col("_first"), F.lit(OK)).otherwise(F.lit(ALREADY_EXISTS)),
            ),
        )
        .drop("_pre", "_first")
    )
    applied = materialize(applied, "insert-outcomes")  # read by the new table and by the caller
    new_table = stored.unionByName(applied.filter(F.col("status") == OK).select(*spec.columns))
    return new_table, applied


def ingest_files(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    files, applied = insert_checked(c.files, requests, FILES_SPEC)
    return c.with_tables(files=files), applied


def ingest_disks(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    disks, applied = insert_checked(c.disks, requests, DISKS_SPEC)
    return c.with_tables(disks=disks), applied


def ingest_rams(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    rams, applied = insert_checked(c.rams, requests, RAMS_SPEC)
    return c.with_tables(rams=rams), applied


# --- A disk and a file together ----------------------------------------------


def _struct_valid(struct: str, spec: TableSpec) -> Column:
    """The struct is present, every field is non-null, fits 32 bits and keeps its rule."""
    fields = [F.col(f"{struct}.{c}") for c in spec.columns]
    conds = [F.col(struct).isNotNull()] + [f.isNotNull() for f in fields]
    conds += [fits_int32(F.col(f"{struct}.{c}")) for c in spec.int32_columns]
    conds += [
        rule_holds(F.col(f"{struct}.{c}"), RULES_BY_COLUMN[c][1]) for c in spec.columns if c in RULES_BY_COLUMN
    ]
    return F.coalesce(all_of(conds), F.lit(False))


def _replay(rows: pd.DataFrame) -> pd.DataFrame:
    """The candidates that are accepted when each is tried in seq order."""
    rows = rows.sort_values("seq")
    disks: set[int] = set()
    files: set[int] = set()
    accepted = []
    for d, f in zip(rows["d"].tolist(), rows["f"].tolist()):
        accepted.append(d not in disks and f not in files)
        if accepted[-1]:
            disks.add(d)
            files.add(f)
    return rows[accepted]


def greedy_pair_matching(cand: DataFrame, checkpoint: Callable[[DataFrame], DataFrame], replayed: int = REPLAYED) -> DataFrame:
    """Accept, in seq order, every candidate sharing no key with an earlier accepted one.

    ``cand`` has seq, d, f. Up to ``replayed`` candidates are tried one after the
    other in one task, however long the chains in which they depend on each other.

    More than that first go through a round in parallel: a candidate with the
    lowest seq for both of its keys is accepted, and all that share a key with it are
    dropped. Each round is two grouped minimums, which a key with very many requests
    reaches already combined, and two anti joins. What remains falls apart into
    groups without common keys. Small groups are replayed side by side, whole groups
    to a task; only one of more than ``replayed`` candidates needs another round.
    """
    remaining = checkpoint(cand)
    accepted = cand.limit(0)
    while (held := remaining.count()) > replayed:
        first_of_disk = remaining.groupBy("d").agg(F.min("seq").alias("seq"))
        first_of_file = remaining.groupBy("f").agg(F.min("seq").alias("seq"))
        acc = checkpoint(first_of_disk.join(first_of_file, "seq").select("seq", "d", "f"))
        remaining = checkpoint(
            remaining.join(acc.select("d"), "d", "left_anti").join(acc.select("f"), "f", "left_anti")
        )
        links = remaining.select(F.col("d").alias("disk_id"), F.col("f").alias("file_id"))
        group = disk_replica_groups(links.select("disk_id").distinct(), links).withColumnRenamed("disk_id", "d")
        grouped = checkpoint(remaining.join(group, "d"))
        large = checkpoint(grouped.groupBy("group_id").count().filter(F.col("count") > replayed).select("group_id"))
        task = F.pmod(F.xxhash64("group_id"), F.lit(1 + 4 * held // replayed))
        small = grouped.join(large, "group_id", "left_anti").select("seq", "d", "f", task.alias("task"))
        accepted = accepted.unionByName(acc).unionByName(checkpoint(small.groupBy("task").applyInPandas(_replay, _CANDIDATE).select("seq", "d", "f")))
        remaining = checkpoint(grouped.join(large, "group_id", "left_semi").select("seq", "d", "f"))
    rest = remaining.withColumn("task", F.lit(0).cast("long"))
    return accepted.unionByName(checkpoint(rest.groupBy("task").applyInPandas(_replay, _CANDIDATE).select("seq", "d", "f")))


def ingest_disk_file_pairs(
    c: Catalog, requests: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] | None = None, replayed: int = REPLAYED
) -> tuple[Catalog, DataFrame]:
    """Add a disk and a file per request, both or neither.

    Precedence: invalid disk -> ERROR; disk stored or added by an earlier OK
    -> ALREADY_EXISTS; invalid file -> ERROR; file stored or added earlier ->
    ALREADY_EXISTS; else OK. The file is not placed on the disk.
    """
    checkpoint = checkpoint or (lambda df: materialize(df, "pair-matching"))
    req = (
        one_row_per_seq(requests)
        .withColumn("d", F.col("disk.disk_id"))
        .withColumn("f", F.col("file.file_id"))
        .withColumn("_dv", _struct_valid("disk", DISKS_SPEC))
        .withColumn("_fv", _struct_valid("file", FILES_SPEC))
    )
    stored_d = c.disks.select(F.col("disk_id").alias("d"), F.lit(True).alias("_ds"))
    stored_f = c.files.select(F.col("file_id").alias("f"), F.lit(True).alias("_fs"))
    req = (
        req.join(stored_d, "d", "left")
        .join(stored_f, "f", "left")
        .withColumn("_ds", F.coalesce("_ds", F.lit(False)))
        .withColumn("_fs", F.coalesce("_fs", F.lit(False)))
    )
    req = checkpoint(req)
    cand = req.filter(F.col("_dv") & F.col("_fv") & ~F.col("_ds") & ~F.col("_fs")).select("seq", "d", "f")
    accepted = greedy_pair_matching(cand, checkpoint, replayed)
    ok_d = accepted.select("d", F.col("seq").alias("_ok_d"))
    ok_f = accepted.select("f", F.col("seq").alias("_ok_f"))
    applied = (
        req.join(ok_d, "d", "left")
        .join(ok_f, "f", "left")
        .withColumn(
            "status",
            F.when(~F.col("_dv"), F.lit(ERROR))
            .when(F.col("_ds") | (F.coalesce(F.col("_ok_d") < F.col("seq"), F.lit(False))), F.lit(ALREADY_EXISTS))
            .when(~F.col("_fv"), F.lit(ERROR))
            .when(F.col("_fs") | (F.coalesce(F.col("_ok_f") < F.col("seq"), F.lit(False))), F.lit(ALREADY_EXISTS))
            .otherwise(F.lit(OK)),
        )
        .drop("d", "f", "_dv", "_fv", "_ds", "_fs", "_ok_d", "_ok_f")
    )
    applied = checkpoint(applied)
    ok = applied.filter(F.col("status") == OK)
    disks = c.disks.unionByName(ok.select("disk.*").select(*DISKS_SPEC.columns))
    files = c.files.unionByName(ok.select("file.*").select(*FILES_SPEC.columns))
    return c.with_tables(disks=disks, files=files), applied
