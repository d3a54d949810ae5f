"""Each query that SQL can state equals its SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from diskledger.plans import reads, writes
from tests.oracle import assert_same_rows, run_duckdb

SQL_NAMES = sorted(
    p.name[: -len(".sql")] for p in resources.files("diskledger.operators").iterdir() if p.name.endswith(".sql")
)


def job(name: str):
    for module in (reads, writes):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_equals_sql(spark, folder_name, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    sql = resources.files("diskledger.operators").joinpath(f"{name}.sql").read_text()
    assert_same_rows(job(name)(spark, folder), run_duckdb(folder, sql))
