"""Data-quality checks over the request logs and the stored catalog.

Every per-request check is a projection over one log: each row's faults are
computed as an array of names from built-in column expressions, so a check
costs one scan of the log plus the collapse of repeated deliveries, and no
further shuffle. The report forms (one row per fault) explode that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskledger.functions.rules import RULES_BY_COLUMN, VALUE_RULES, any_of, fits_int32, one_row_per_seq, rule_holds
from diskledger.sources.catalog import Catalog, materialize
from diskledger.sources.schemas import CATALOG_SCHEMAS

_DISK_FIELDS = ["disk_id", "manufacturing_company", "speed", "free_space", "cost_per_byte"]
_FILE_FIELDS = ["file_id", "file_type", "size_needed"]
_DISK_INTS = ["disk_id", "speed", "free_space", "cost_per_byte"]
_FILE_INTS = ["file_id", "size_needed"]

# Per log: the required columns, and the integer columns stored in 32 bits.
# Struct fields of pair_requests are named "disk.<field>" and "file.<field>".
REQUIRED: dict[str, list[str]] = {
    "file_requests": _FILE_FIELDS,
    "disk_requests": _DISK_FIELDS,
    "ram_requests": ["ram_id", "ram_size", "company"],
    "pair_requests": [f"disk.{c}" for c in _DISK_FIELDS] + [f"file.{c}" for c in _FILE_FIELDS],
    "placement_requests": ["file_id", "disk_id", "size"],
    "attach_requests": ["ram_id", "disk_id"],
    "delete_requests": ["entity_id"],
}
INTEGERS: dict[str, list[str]] = {
    "file_requests": _FILE_INTS,
    "disk_requests": _DISK_INTS,
    "ram_requests": ["ram_id", "ram_size"],
    "pair_requests": [f"disk.{c}" for c in _DISK_INTS] + [f"file.{c}" for c in _FILE_INTS],
    "placement_requests": ["file_id", "disk_id", "size"],
    "attach_requests": ["ram_id", "disk_id"],
    "delete_requests": ["entity_id", "size"],
}
# The add-request logs carry the catalog's value rules.
RULE_LOGS = ["file_requests", "disk_requests", "ram_requests", "pair_requests"]


def _col(name: str) -> Column:
    return F.col(name)


def _required_here(log: str, column: str) -> Column:
    """Whether ``column`` is required for this row (a place needs a size)."""
    if log == "placement_requests" and column == "size":
        return F.col("action") == "place"
    return F.lit(True)


def _names(pairs: list[tuple[Column, str]]) -> Column:
    """array<string> of the names whose condition is true, in the given order."""
    if not pairs:
        return F.array().cast("array<string>")
    arr = F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs])
    return F.filter(arr, lambda x: x.isNotNull())


def null_faults(log: str) -> Column:
    return _names([(_col(c).isNull() & _required_here(log, c), c) for c in REQUIRED[log]])


def rule_faults(log: str) -> Column:
    if log not in RULE_LOGS:
        return _names([])
    pairs = []
    for c in INTEGERS[log]:
        base = c.split(".")[-1]
        if base in RULES_BY_COLUMN:
            name, op = RULES_BY_COLUMN[base]
            pairs.append((~rule_holds(_col(c), op), name))
    # Rule order follows the catalog's list of eight rules.
    order = {n: i for i, (n, _, _) in enumerate(VALUE_RULES)}
    pairs.sort(key=lambda p: order[p[1]])
    return _names(pairs)


def range_faults(log: str) -> Column:
    return _names([(~fits_int32(_col(c)), c) for c in INTEGERS[log]])


def _report(log: str, df: DataFrame, faults: Column, name: str) -> DataFrame:
    # Only rows with a fault are shuffled to drop repeated deliveries.
    faulty = one_row_per_seq(df.select("seq", faults.alias("_faults")).filter(F.size("_faults") > 0))
    return faulty.select(F.lit(log).alias("log"), "seq", F.explode("_faults").alias(name))


def check_not_null(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, column_name for every missing required value."""
    parts = [_report(n, df, null_faults(n), "column_name") for n, df in logs.items()]
    return _union(parts)


def check_rules(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, rule_name for every broken value rule in the add-request logs."""
    parts = [_report(n, logs[n], rule_faults(n), "rule_name") for n in RULE_LOGS if n in logs]
    return _union(parts)


def check_int_range(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, column_name, value for every integer beyond signed 32 bits."""
    parts = []
    for n, df in logs.items():
        pairs = F.filter(
            F.array(
                *[
                    F.when(~fits_int32(_col(c)), F.struct(F.lit(c).alias("column_name"), _col(c).alias("value")))
                    for c in INTEGERS[n]
                ]
            ),
            lambda x: x.isNotNull(),
        )
        parts.append(
            one_row_per_seq(df.select("seq", pairs.alias("_faults")).filter(F.size("_faults") > 0))
            .select(F.lit(n).alias("log"), "seq", F.inline("_faults"))
        )
    return _union(parts)


# Keys of the add-request logs and the catalog table each must be new to.
UNIQUE_KEYS: list[tuple[str, str, str, str]] = [
    ("file_requests", "file_id", "files", "file_id"),
    ("disk_requests", "disk_id", "disks", "disk_id"),
    ("ram_requests", "ram_id", "rams", "ram_id"),
    ("pair_requests", "disk.disk_id", "disks", "disk_id"),
    ("pair_requests", "file.file_id", "files", "file_id"),
]


def check_unique(c: Catalog, logs: dict[str, DataFrame]) -> DataFrame:
    """log, key_column, key_value, requests, stored for repeated or existing keys.

    Per log and key, one hash aggregation (partial counts are combined
    map-side, so a hot key adds one row per task) and one join to the stored
    keys.
    """
    parts = []
    for log, key_col, table, table_key in UNIQUE_KEYS:
        if log not in logs:
            continue
        counted = (
            one_row_per_seq(logs[log])
            .select(_col(key_col).alias("key_value"))
            .filter(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("requests"))
        )
        stored = c.table(table).select(F.col(table_key).alias("key_value")).distinct().withColumn("stored", F.lit(True))
        parts.append(
            counted.join(stored, "key_value", "left")
            .select(
                F.lit(log).alias("log"),
                F.lit(key_col).alias("key_column"),
                "key_value",
                "requests",
                F.coalesce("stored", F.lit(False)).alias("stored"),
            )
            .filter((F.col("requests") > 1) | F.col("stored"))
        )
    return _union(parts)


# Link logs, and the parent each id column must name.
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "placement_requests": [("file_id", "file", "files"), ("disk_id", "disk", "disks")],
    "attach_requests": [("ram_id", "ram", "rams"), ("disk_id", "disk", "disks")],
}


def check_foreign_keys(c: Catalog, logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, parent, missing_id for link requests naming a missing parent."""
    parts = []
    for log, refs in FOREIGN_KEYS.items():
        if log not in logs:
            continue
        req = one_row_per_seq(logs[log])
        for col, parent, table in refs:
            keys = c.table(table).select(F.col(col).alias("missing_id")).distinct()
            parts.append(
                req.filter(F.col(col).isNotNull())
                .select("seq", F.col(col).alias("missing_id"))
                .join(keys, "missing_id", "left_anti")
                .select(F.lit(log).alias("log"), "seq", F.lit(parent).alias("parent"), "missing_id")
            )
    return _union(parts)


def with_reasons(log: str, df: DataFrame) -> DataFrame:
    """One row per seq with ``reasons`` (sorted, distinct) and ``valid``."""
    reasons = F.array_sort(
        F.array_distinct(
            F.concat(
                F.transform(null_faults(log), lambda x: F.concat(F.lit("not_null:"), x)),
                F.transform(rule_faults(log), lambda x: F.concat(F.lit("rule:"), x)),
                F.transform(range_faults(log), lambda x: F.concat(F.lit("range:"), x)),
            )
        )
    )
    return one_row_per_seq(df).withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


# --- The stored catalog -------------------------------------------------------

_TABLE_KEYS = {
    "files": ["file_id"],
    "disks": ["disk_id"],
    "rams": ["ram_id"],
    "file_placements": ["file_id", "disk_id"],
    "ram_attachments": ["ram_id", "disk_id"],
}
_LINK_PARENTS = {
    "file_placements": [("file_id", "files"), ("disk_id", "disks")],
    "ram_attachments": [("ram_id", "rams"), ("disk_id", "disks")],
}


def row_faults(table: str) -> dict[str, Column]:
    """What can be wrong with a stored row by itself: each check's name, and whether a row fails it."""
    fields = CATALOG_SCHEMAS[table].fields
    ints = [f.name for f in fields if f.dataType.simpleString() == "bigint"]
    faults = {
        "not_null": any_of([F.col(f.name).isNull() for f in fields]),
        "int_range": any_of([~fits_int32(F.col(n)) for n in ints]),
    }
    if table in ("files", "disks", "rams"):
        faults["rules"] = any_of([~rule_holds(F.col(n), RULES_BY_COLUMN[n][1]) for n in ints if n in RULES_BY_COLUMN])
    return faults


def catalog_integrity_report(c: Catalog) -> DataFrame:
    """table_name, check_name, violations: 20 rows, 0 where a check finds nothing."""
    parts = []
    for table, key in _TABLE_KEYS.items():
        df = c.table(table)
        row_checks = row_faults(table)
        if table in _LINK_PARENTS:
            flagged = df
            missing = []
            for i, (col, parent) in enumerate(_LINK_PARENTS[table]):
                flag = f"_has_{i}"
                keys = c.table(parent).select(col).distinct().withColumn(flag, F.lit(True))
                flagged = flagged.join(keys, col, "left")
                missing.append(F.col(flag).isNull())
            df = flagged
            row_checks["foreign_keys"] = any_of(missing)
        counts = df.agg(
            *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in row_checks.items()]
        ).select(
            F.lit(table).alias("table_name"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
                        for n in row_checks
                    ]
                )
            ),
        )
        # Rows beyond the first per key; a hot key is one partial count per task.
        repeats = (
            c.table(table).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"), "violations")
        )
        parts += [counts, repeats]
    return _union(parts)


# --- Repeated deliveries and late arrivals ------------------------------------


def delivery_stats(log: str, df: DataFrame, buckets: int = 0) -> DataFrame:
    """log, rows, requests, repeated_rows, late_requests for one request log.

    A request is late when its requested_at is earlier than the latest
    requested_at among requests with a lower seq. The running maximum is
    computed without a global single-task window: requests are range
    partitioned by seq into balanced buckets, each bucket takes a running
    maximum inside itself, and the maxima of all earlier buckets (one row per
    bucket) supply the prefix.
    """
    rows = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("log", F.lit(log))
    req = one_row_per_seq(df).select("seq", "requested_at")
    n_buckets = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Written once, so that both uses below see the same bucket boundaries.
    ranged = materialize(req.repartitionByRange(n_buckets, "seq").withColumn("_b", F.spark_partition_id()), "delivery_ranges")
    # Buckets are seq ranges, so bucket order is seq order.
    per_bucket = ranged.groupBy("_b").agg(F.max("requested_at").alias("_bmax"), F.min("seq").alias("_bmin"))
    before = per_bucket.withColumn(
        "_prev", F.max("_bmax").over(Window.orderBy("_bmin").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_prev")
    inside = Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    late = (
        ranged.withColumn("_run", F.max("requested_at").over(inside))
        .join(F.broadcast(before), "_b")
        .withColumn("_ref", F.greatest("_run", "_prev"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("requested_at") < F.col("_ref"), F.lit(1))).alias("late_requests"),
        )
        .withColumn("log", F.lit(log))
    )
    return rows.join(late, "log").select(
        "log",
        F.col("rows").cast("bigint"),
        F.col("requests").cast("bigint"),
        (F.col("rows") - F.col("requests")).cast("bigint").alias("repeated_rows"),
        F.col("late_requests").cast("bigint"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "catalog_integrity_report",
    "check_foreign_keys",
    "check_int_range",
    "check_not_null",
    "check_rules",
    "check_unique",
    "delivery_stats",
    "row_faults",
    "with_reasons",
]
