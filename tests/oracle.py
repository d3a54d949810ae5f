"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb
import pandas as pd

from diskledger.sources.schemas import CATALOG_TABLES, LOG_TABLES


def sql_text(module: str, name: str) -> str:
    return resources.files(module).joinpath(f"{name}.sql").read_text()


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in [*CATALOG_TABLES, *LOG_TABLES, "users", "user_requests"]:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**' )" if os.path.isdir(path)
                        else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return int(v)
    except ImportError:
        pass
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
