"""Jobs whose answers are checked by construction: round trips, restarts and streams."""

from __future__ import annotations

import os
import shutil
import uuid
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from diskledger.operators import analytics, checks
from diskledger.plans import tables, writes
from diskledger.sources.catalog import (
    Catalog,
    SchemaMismatch,
    catalog_objects,
    create_catalog_tables,
    database_catalog,
    drop_catalog_tables,
    insert_catalog,
    new_location,
    read_catalog,
    read_log,
    save_catalog,
    table_path,
)
from diskledger.sources.schemas import CATALOG_SCHEMAS, CATALOG_TABLES, SUMMARY_VIEWS
from diskledger.streaming import request_rate_by_hour, stream_file_ingest, stream_placement_requests
from tests.sequential_model import Model
from tests.test_writes import CASES


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_save_reads_back_unchanged(spark, sf001):
    target = new_location(spark, "test_save")
    counts = {r.table_name: r.row_count for r in tables.save_catalog(spark, sf001, target).collect()}
    before = read_catalog(spark, sf001)
    after = read_catalog(spark, target)
    for t in CATALOG_TABLES:
        assert rows(after.table(t)) == rows(before.table(t))
        assert counts[t] == before.table(t).count()


def test_save_refuses_its_source(spark, sf001):
    c = read_catalog(spark, sf001)
    with pytest.raises(ValueError):
        save_catalog(spark, c, sf001)
    assert os.path.exists(table_path(sf001, "files"))


def test_load_refuses_a_mismatching_schema(spark, sf001, tmp_path):
    folder = tmp_path / "catalog"
    folder.mkdir()
    for t in CATALOG_TABLES:
        shutil.copyfile(table_path(sf001, t), folder / f"{t}.parquet")
    table = pq.read_table(folder / "disks.parquet")
    pq.write_table(table.rename_columns([*table.column_names[:-1], "price"]), folder / "disks.parquet")
    with pytest.raises(SchemaMismatch, match="disks"):
        tables.load_catalog(spark, str(folder))


def test_clear_and_drop_are_repeatable(spark, sf001):
    cleared = tables.clear_catalog(spark, sf001)
    assert {r.row_count for r in cleared.collect()} == {0}
    db = "diskledger_test_drop"
    create_catalog_tables(spark, db, new_location(spark, "test_drop"))
    assert {r.present for r in catalog_objects(spark, db).collect()} == {True}
    for _ in range(2):
        dropped = tables.drop_catalog(spark, sf001, database=db)
        assert [r.present for r in dropped.collect()] == [False] * 7
    databases = len(spark.catalog.listDatabases())
    tables.drop_catalog(spark, sf001)
    assert len(spark.catalog.listDatabases()) == databases


def test_catalog_in_database_keeps_rows_until_cleared(spark, sf001):
    got = {(r.stage, r.object_name): r.row_count for r in tables.catalog_in_database(spark, sf001).collect()}
    c = read_catalog(spark, sf001)
    stored = {t: c.table(t).count() for t in CATALOG_TABLES}
    stored |= dict.fromkeys(SUMMARY_VIEWS, stored["disks"])
    want = {}
    for stage, filled in [("created", 0), ("filled", 1), ("created_again", 1), ("cleared", 0)]:
        want |= {(stage, name): n * filled for name, n in stored.items()}
    assert got == want


def test_quarantine_splits_every_request_once(spark, odd):
    target = new_location(spark, "test_quarantine")
    out = writes.quarantine_requests(spark, odd, target)
    for log in writes.ALL_LOGS:
        written = spark.read.parquet(table_path(target, log))
        assert written.count() == read_log(spark, odd, log).select("seq").distinct().count()
        part = out.filter(F.col("log") == log)
        bad = part.filter(~F.col("valid"))
        assert bad.filter(F.size("reasons") == 0).count() == 0
        assert part.filter(F.col("valid") & (F.size("reasons") > 0)).count() == 0
    # Every fault the three checks report is one of the reasons.
    logs = {n: read_log(spark, odd, n) for n in writes.ALL_LOGS}
    faults = (
        checks.check_not_null(logs).select("log", "seq", F.concat(F.lit("not_null:"), "column_name").alias("r"))
        .unionByName(checks.check_rules(logs).select("log", "seq", F.concat(F.lit("rule:"), "rule_name").alias("r")))
        .unionByName(
            checks.check_int_range(logs).select("log", "seq", F.concat(F.lit("range:"), "column_name").alias("r"))
        )
    )
    exploded = out.select("log", "seq", F.explode("reasons").alias("r"))
    assert rows(faults.distinct()) == rows(exploded)


def test_integrity_report_counts_odd_repeats(spark, odd):
    report = {(r.table_name, r.check_name): r.violations for r in writes.catalog_integrity_report(spark, odd).collect()}
    assert len(report) == 20
    placements = read_catalog(spark, odd).file_placements
    assert report[("file_placements", "unique")] == placements.count() - placements.distinct().count()
    assert report[("files", "not_null")] == 0


def test_integrity_report_counts_every_fault(spark):
    """A catalog made up for the test, with faults of every kind."""
    big = 2**31
    stored = {
        "files": [(1, "a", 5), (1, "a", 5), (2, None, 3), (-3, "b", -1), (4, "c", big)],
        "disks": [(1, "c", 1, 10, 1)] * 3 + [(2, "c", 0, 10, 1), (3, None, 1, 10, 1), (4, "c", 1, big, 1), (5, "c", 1, -1, 0)],
        "rams": [(1, 4, "c"), (-2, 4, "c"), (3, 4, None), (4, big, "c"), (5, big, "c")],
        "file_placements": [(1, 1), (1, 1), (9, 1), (1, 9), (big, 1)],
        "ram_attachments": [(1, 1), (-2, 2), (8, 8)],
    }
    made = {
        t: spark.createDataFrame(r, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_SCHEMAS[t].fields))
        for t, r in stored.items()
    }
    want = {
        "files": {"not_null": 1, "int_range": 1, "rules": 1, "unique": 1},
        "disks": {"not_null": 1, "int_range": 1, "rules": 2, "unique": 2},
        "rams": {"not_null": 1, "int_range": 2, "rules": 1, "unique": 0},
        "file_placements": {"not_null": 0, "int_range": 1, "unique": 1, "foreign_keys": 3},
        "ram_attachments": {"not_null": 0, "int_range": 0, "unique": 0, "foreign_keys": 1},
    }
    got = rows(checks.catalog_integrity_report(Catalog(**made)))
    assert got == sorted((t, check, n) for t, found in want.items() for check, n in found.items())


def test_status_summary_equals_one_request_at_a_time(spark, odd):
    want = {}
    for name, log, _, only in CASES:
        if name in writes.SUMMARISED:
            requests = pd.read_parquet(f"{odd}/{log}.parquet")
            requests = requests[requests[only[0]] == only[1]] if only else requests
            done = Counter(Model.from_folder(odd).apply(log, requests).values())
            want |= {(name, status): n for status, n in done.items()}
    got = writes.status_summary(spark, odd).collect()
    assert {(r.operation, r.status): r.requests for r in got} == want and len(got) == len(want)


def test_delivered_logs_are_written_once_per_request_in_order(spark, odd):
    target = new_location(spark, "test_deliveries")
    writes.dedupe_deliveries(spark, odd, target)
    for log in writes.ALL_LOGS:
        path = table_path(target, log)
        parts = sorted(Path(path.removeprefix("file:")).glob("part-*.parquet"))
        seqs = [s for part in parts for s in pq.read_table(part, columns=["seq"])["seq"].to_pylist()]
        assert seqs == sorted(set(seqs))
        assert rows(spark.read.parquet(path)) == rows(read_log(spark, odd, log).dropDuplicates(["seq"]))


def _split_log(spark, folder, log, parts, target):
    """Write the log as ``parts`` files in arrival (file) order, one per stream batch."""
    table = pq.read_table(table_path(folder, log))
    os.makedirs(target)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(target, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return target


def test_stream_file_ingest_equals_batch(spark, sf001, tmp_path):
    source = _split_log(spark, sf001, "file_requests", 6, str(tmp_path / "arrivals"))
    location = new_location(spark, "test_stream_files")
    got = stream_file_ingest(spark, sf001, source=source, location=location, max_files=1)
    # A restart over the same checkpoint re-applies nothing and gives the same answer.
    again = stream_file_ingest(spark, sf001, source=source, location=location, max_files=1)
    want = writes.ingest_files(spark, sf001)
    assert rows(got) == rows(want) == rows(again)


def test_stream_placements_equal_batch(spark, sf001, tmp_path):
    source = _split_log(spark, sf001, "placement_requests", 5, str(tmp_path / "arrivals"))
    location = new_location(spark, "test_stream_placements")
    got = stream_placement_requests(spark, sf001, source=source, location=location, max_files=2)
    again = stream_placement_requests(spark, sf001, source=source, location=location, max_files=2)
    want = writes.apply_placement_log(spark, sf001)
    assert rows(got) == rows(want) == rows(again)
    model = Model.from_folder(sf001)
    model.apply("placement_requests", pd.read_parquet(f"{sf001}/placement_requests.parquet"))
    results = list(Path(location.removeprefix("file:")).glob("result-*"))
    assert len(results) == 2
    for result in results:
        for t in ("disks", "file_placements"):
            assert sorted(set(rows(spark.read.parquet(table_path(str(result), t))))) == model.table_rows()[t]


def test_request_rate_counts_every_request_once(spark, sf001, tmp_path):
    arrivals = Path(_split_log(spark, sf001, "placement_requests", 8, str(tmp_path / "arrivals")))
    source, location = tmp_path / "source", new_location(spark, "test_request_rate")
    source.mkdir()
    parts = sorted(arrivals.iterdir())
    # The stream stops after five files and goes on from there when the others have come.
    for some in (parts[:5], parts[5:]):
        for part in some:
            shutil.copy2(part, source)
        got = request_rate_by_hour(spark, sf001, source=str(source), location=location, max_files=1)
    log = read_log(spark, sf001, "placement_requests").dropDuplicates(["seq"])
    want = log.groupBy(
        F.date_trunc("hour", F.col("requested_at").cast("timestamp")).alias("window_start"), "action"
    ).agg(F.count(F.lit(1)).alias("requests"))
    assert rows(got) == rows(want, ["window_start", "action", "requests"])


def test_requests_later_than_allowed_are_reported(spark, sf001, tmp_path, recwarn):
    source = _split_log(spark, sf001, "placement_requests", 8, str(tmp_path / "arrivals"))
    # Made up: the latest requests arrive first.
    for i, path in enumerate(sorted(Path(source).iterdir(), reverse=True)):
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    counted = {}
    for lateness in ("30 days", "1 minute"):
        recwarn.clear()
        got = request_rate_by_hour(spark, sf001, source=source, max_files=1, lateness=lateness)
        told = [int(str(w.message).split()[0]) for w in recwarn if "not counted" in str(w.message)]
        counted[lateness] = (got.agg(F.sum("requests")).first()[0], sum(told))
    requests = read_log(spark, sf001, "placement_requests").select("seq").distinct().count()
    assert counted["30 days"] == (requests, 0)
    some, late = counted["1 minute"]
    assert late > 0 and some < requests <= some + late


def test_lookups_leave_bucketed_tables_where_they_are(spark, sf001):
    db = f"lookups_{uuid.uuid4().hex[:8]}"
    create_catalog_tables(spark, db, new_location(spark, "test_lookups"), 16)
    c = read_catalog(spark, sf001)
    insert_catalog(spark, db, c, 16)
    stored = database_catalog(spark, db)
    keys = read_log(spark, sf001, "placement_requests")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = analytics.get_files(stored, keys)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert rows(found) == rows(analytics.get_files(c, keys))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Above the stored table's scan, no exchange comes before the join.
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if f"{db}.files" in line)
    depth = len(lines[scan])
    for line in reversed(lines[: scan + 1]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            depth = own
            assert "Exchange" not in line
            if "Join" in line:
                break
    else:
        raise AssertionError(plan)
    named, own = (rows(tables.lookups_in_database(spark, sf001, name)) for name in (db, None))
    assert named == own and {("file", r.file_id, r.found) for r in analytics.get_files(c, keys).collect()} <= set(own)
    drop_catalog_tables(spark, db)
