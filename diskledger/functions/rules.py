"""Column expressions for the catalog's value rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. A rule that meets a null passes; nulls are reported by the
not-null check instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskledger.sources.schemas import INT32_MAX, INT32_MIN

# The catalog's eight value rules: name, column, and the test it must pass.
VALUE_RULES: list[tuple[str, str, str]] = [
    ("file_id_positive", "file_id", "> 0"),
    ("size_needed_nonnegative", "size_needed", ">= 0"),
    ("disk_id_positive", "disk_id", "> 0"),
    ("speed_positive", "speed", "> 0"),
    ("cost_per_byte_positive", "cost_per_byte", "> 0"),
    ("free_space_nonnegative", "free_space", ">= 0"),
    ("ram_id_positive", "ram_id", "> 0"),
    ("ram_size_positive", "ram_size", "> 0"),
]

RULES_BY_COLUMN: dict[str, tuple[str, str]] = {c: (n, op) for n, c, op in VALUE_RULES}


def rule_holds(col: Column, op: str) -> Column:
    """True when the value passes the rule or is null."""
    test = col > 0 if op == "> 0" else col >= 0
    return col.isNull() | test


def fits_int32(col: Column) -> Column:
    """True when the value is null or fits a signed 32-bit integer."""
    return col.isNull() | col.between(INT32_MIN, INT32_MAX)


def all_of(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def any_of(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def one_row_per_seq(log: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows with equal ``seq`` are identical."""
    return log.dropDuplicates(["seq"])
