"""Copies that take over changes range by range, against the changed tables themselves."""

from __future__ import annotations

import pytest
from diskledger.plans import copies
from diskledger.sources.catalog import new_location, read_catalog
from diskledger.sources.schemas import CATALOG_SCHEMAS, CATALOG_TABLES


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files(spark, ids, size=1):
    return spark.createDataFrame([(i, "a", size) for i in ids], CATALOG_SCHEMAS["files"])


def test_a_copy_equals_the_catalog_after_the_night(spark, sf001, monkeypatch):
    copy, kept = new_location(spark, "test_copies"), []
    run = copies.run_nightly
    monkeypatch.setattr(copies, "run_nightly", lambda *a: kept.append(run(*a)) or kept[0])
    report = {r.table_name: r for r in copies.copy_after_night(spark, sf001, copy, 500).collect()}
    after, copied = kept[0][0], copies.copied_catalog(spark, copy)
    for t in CATALOG_TABLES:
        assert rows(copied.table(t)) == rows(after.table(t)) and report[t].row_count == after.table(t).count()
    assert set(report) == set(CATALOG_TABLES) and read_catalog(spark, sf001).files.count() != report["files"].row_count
