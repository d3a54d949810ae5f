"""Schemas and Parquet storage of the catalog and its request logs."""

from diskledger.sources.catalog import (
    Catalog,
    SchemaMismatch,
    empty_catalog,
    new_location,
    read_catalog,
    read_log,
    read_table,
    row_counts,
    save_catalog,
    table_path,
    work_root,
    write_tables,
)

__all__ = [
    "Catalog",
    "SchemaMismatch",
    "empty_catalog",
    "new_location",
    "read_catalog",
    "read_log",
    "read_table",
    "row_counts",
    "save_catalog",
    "table_path",
    "work_root",
    "write_tables",
]
