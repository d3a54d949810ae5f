"""Declared schemas of the catalog tables and the request logs.

The catalog holds three entity tables (files, disks, rams) and two link
tables (file_placements, ram_attachments). Every catalog column is required;
integers are stored as 64-bit longs but must fit in signed 32 bits, which the
checks enforce on every insert.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()  # microseconds, UTC wall clock, as stored


def _struct(*fields: tuple[str, T.DataType], nullable: bool = False) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


FILES = _struct(("file_id", L), ("file_type", S), ("size_needed", L))
DISKS = _struct(
    ("disk_id", L),
    ("manufacturing_company", S),
    ("speed", L),
    ("free_space", L),
    ("cost_per_byte", L),
)
RAMS = _struct(("ram_id", L), ("ram_size", L), ("company", S))
FILE_PLACEMENTS = _struct(("file_id", L), ("disk_id", L))
RAM_ATTACHMENTS = _struct(("ram_id", L), ("disk_id", L))

CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "files": FILES,
    "disks": DISKS,
    "rams": RAMS,
    "file_placements": FILE_PLACEMENTS,
    "ram_attachments": RAM_ATTACHMENTS,
}

# Key columns of each catalog table.
CATALOG_KEYS: dict[str, list[str]] = {
    "files": ["file_id"],
    "disks": ["disk_id"],
    "rams": ["ram_id"],
    "file_placements": ["file_id", "disk_id"],
    "ram_attachments": ["ram_id", "disk_id"],
}

CATALOG_TABLES = list(CATALOG_SCHEMAS)

# The two per-disk summary views kept next to the tables.
SUMMARY_VIEWS = ["disk_ram_summary", "disk_file_summary"]


def _log(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = [("seq", L), *fields, ("requested_at", TS)]
    return _struct(*cols, nullable=True)


FILE_REQUESTS = _log(("file_id", L), ("file_type", S), ("size_needed", L))
DISK_REQUESTS = _log(
    ("disk_id", L),
    ("manufacturing_company", S),
    ("speed", L),
    ("free_space", L),
    ("cost_per_byte", L),
)
RAM_REQUESTS = _log(("ram_id", L), ("ram_size", L), ("company", S))
PAIR_REQUESTS = _log(
    ("disk", _struct(*[(f.name, f.dataType) for f in DISKS.fields], nullable=True)),
    ("file", _struct(*[(f.name, f.dataType) for f in FILES.fields], nullable=True)),
)
PLACEMENT_REQUESTS = _log(("action", S), ("file_id", L), ("disk_id", L), ("size", L))
ATTACH_REQUESTS = _log(("action", S), ("ram_id", L), ("disk_id", L))
DELETE_REQUESTS = _log(("entity", S), ("entity_id", L), ("size", L))

LOG_SCHEMAS: dict[str, T.StructType] = {
    "file_requests": FILE_REQUESTS,
    "disk_requests": DISK_REQUESTS,
    "ram_requests": RAM_REQUESTS,
    "pair_requests": PAIR_REQUESTS,
    "placement_requests": PLACEMENT_REQUESTS,
    "attach_requests": ATTACH_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
}

LOG_TABLES = list(LOG_SCHEMAS)

# Request outcome names, in the order of their numeric codes 0..4.
OK = "OK"
NOT_EXISTS = "NOT_EXISTS"
ALREADY_EXISTS = "ALREADY_EXISTS"
ERROR = "ERROR"
BAD_PARAMS = "BAD_PARAMS"
STATUSES = [OK, NOT_EXISTS, ALREADY_EXISTS, ERROR, BAD_PARAMS]

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A table outside the catalog, with the log of requests to insert and delete its rows.
USERS = _struct(("id", L), ("name", S))
USER_REQUESTS = _log(("action", S), ("id", L), ("name", S), ("persistent", T.BooleanType()))
