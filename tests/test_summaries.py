"""Summaries without a SQL statement, checked against brute force on small tables."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from diskledger.operators import analytics, ingest
from diskledger.plans import reads, writes
from diskledger.sources.catalog import empty_catalog, new_location
from tests.sequential_model import Model

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", FOLDERS)
def test_size_quantiles_within_rank_band(spark, name):
    folder = folder_of(name)
    files = pd.read_parquet(f"{folder}/files.parquet")
    got = {r.file_type: r for r in reads.file_size_quantiles(spark, folder).collect()}
    assert set(got) == set(files["file_type"])
    for ftype, group in files.groupby("file_type"):
        sizes = sorted(group["size_needed"])
        n = len(sizes)
        row = got[ftype]
        assert row.files == n
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            # Positions (1-based) this value occupies among the sorted sizes.
            lo = sizes.index(value) + 1
            hi = n - sizes[::-1].index(value)
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_files_per_company_exact(spark, name):
    folder = folder_of(name)
    disks = pd.read_parquet(f"{folder}/disks.parquet")
    pl = pd.read_parquet(f"{folder}/file_placements.parquet")
    want = pl.merge(disks, on="disk_id").groupby("manufacturing_company")["file_id"].nunique().to_dict()
    got = {r.manufacturing_company: r.files for r in reads.distinct_files_per_company(spark, folder).collect()}
    assert set(got) == set(want)
    for company, exact in want.items():
        assert abs(got[company] - exact) <= 0.02 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_heavy_disks_band(spark, name):
    folder = folder_of(name)
    pl = pd.read_parquet(f"{folder}/file_placements.parquet")
    n = len(pl)
    counts = pl.groupby("disk_id").size().to_dict()
    got = {r.disk_id: r.placements for r in reads.heavy_disks(spark, folder).collect()}
    for disk, c in counts.items():
        if c >= 0.01 * n:
            assert disk in got
        if c < 0.005 * n:
            assert disk not in got
    for disk, est in got.items():
        assert abs(est - counts[disk]) <= 0.001 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_replica_groups_equal_union_find(spark, name):
    folder = folder_of(name)
    disks = pd.read_parquet(f"{folder}/disks.parquet")["disk_id"].tolist()
    pl = pd.read_parquet(f"{folder}/file_placements.parquet")
    parent = {d: d for d in disks}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, group in pl.groupby("file_id"):
        ds = group["disk_id"].tolist()
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in disks:
        members[find(d)].append(d)
    want = {d: min(ms) for ms in members.values() for d in ms}
    got = {r.disk_id: r.group_id for r in reads.disk_replica_groups(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drift_report_equals_model(spark, name):
    folder = folder_of(name)
    model = Model.from_folder(folder)
    before_free = {d: v[2] for d, v in model.disks.items()}
    before_links = set(model.placements)
    statuses = model.apply("placement_requests", pd.read_parquet(f"{folder}/placement_requests.parquet"))
    assert statuses
    sizes = {f: v[1] for f, v in model.files.items()}

    def occupied(links, disk):
        return sum(sizes[f] for f, d in links if d == disk)

    got = {r.disk_id: r for r in writes.placement_drift_report(spark, folder).collect()}
    changed = {d for d in model.disks if model.disks[d][2] != before_free[d]}
    changed |= {d for _, d in before_links ^ model.placements}
    assert changed <= set(got)
    for disk, row in got.items():
        assert row.free_space_before == before_free[disk]
        assert row.free_space_after == model.disks[disk][2]
        assert row.occupied_before == occupied(before_links, disk)
        assert row.occupied_after == occupied(model.placements, disk)
        assert row.drift == (row.free_space_after + row.occupied_after) - (row.free_space_before + row.occupied_before)


def test_checked_insert_into_a_caller_table(spark):
    """A caller-defined table with its own key and rules; the rows are made up for the test."""
    spec = ingest.TableSpec(
        columns=["company", "speed"],
        key=["company"],
        int32_columns=["speed"],
        rules={"speed_positive": lambda: F.col("speed").isNull() | (F.col("speed") > 0)},
    )
    stored = spark.createDataFrame([("Acme", 5)], "company string, speed bigint")
    requests = spark.createDataFrame(
        [
            (1, "Acme", 7, None),  # key stored already
            (2, "Bolt", -1, None),  # breaks the rule
            (3, "Bolt", 3, None),  # first valid request for the key
            (4, "Bolt", 4, None),  # key added by seq 3
            (5, "Core", 5_000_000_000, None),  # beyond 32 bits
            (6, None, 2, None),  # missing value
            (3, "Bolt", 3, None),  # a repeated delivery of seq 3
        ],
        "seq bigint, company string, speed bigint, requested_at timestamp_ntz",
    )
    table, applied = ingest.insert_checked(stored, requests, spec)
    assert {r.seq: r.status for r in applied.collect()} == {
        1: "ALREADY_EXISTS", 2: "BAD_PARAMS", 3: "OK", 4: "ALREADY_EXISTS", 5: "ERROR", 6: "BAD_PARAMS",
    }
    assert sorted(tuple(r) for r in table.collect()) == [("Acme", 5), ("Bolt", 3)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_inserts_and_deletes_leave_the_users_they_report(spark, name):
    folder = folder_of(name)
    users = pd.read_parquet(f"{folder}/users.parquet")
    requests = pd.read_parquet(f"{folder}/user_requests.parquet").drop_duplicates("seq").sort_values("seq")

    target = new_location(spark, "test_insert")
    got = {r.seq: r.status for r in writes.insert_rows_checked(spark, folder, target).collect()}
    ids, want = set(users["id"]), {}
    for r in requests[requests["action"] == "insert"].itertuples():
        if pd.notna(r.id) and not -(2**31) <= r.id < 2**31:
            want[r.seq] = "ERROR"
        elif pd.isna(r.id) or pd.isna(r.name) or not r.name.strip(" "):
            want[r.seq] = "BAD_PARAMS"
        else:
            want[r.seq] = "ALREADY_EXISTS" if r.id in ids else "OK"
            ids.add(r.id)
    assert got == want
    assert {r.id for r in spark.read.parquet(f"{target}/users.parquet").collect()} == ids

    target = new_location(spark, "test_delete")
    out = writes.delete_rows(spark, folder, target).join(
        spark.createDataFrame([(int(r.seq), r.persistent is not False) for r in requests.itertuples()], "seq long, lasting boolean"),
        "seq",
    )
    removed = out.filter("lasting").agg(F.sum("affected_rows")).first()[0]
    assert removed and spark.read.parquet(f"{target}/users.parquet").count() == len(users) - removed


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_forecast_ends_with_the_written_balances(spark, name):
    folder = folder_of(name)
    model = Model.from_folder(folder)
    log = pd.read_parquet(f"{folder}/placement_requests.parquet").drop_duplicates("seq").sort_values("seq")
    days = sorted(set(log["requested_at"].dt.date))
    freed = defaultdict(int)
    stored = {d: v[2] for d, v in model.disks.items()}
    for i in range(len(log)):
        disk, day = log["disk_id"].iloc[i], log["requested_at"].iloc[i].date()
        before = model.disks[disk][2] if disk in stored else 0
        model.apply("placement_requests", log.iloc[i : i + 1])
        freed[disk, day] += (model.disks[disk][2] if disk in stored else 0) - before
    got = {(r.disk_id, r.day): r.free_space_left for r in writes.disk_fill_forecast(spark, folder).collect()}
    assert got == {(d, day): free + sum(freed[d, e] for e in days if e <= day) for d, free in stored.items() for day in days}


def test_pair_overlap_has_tasks_for_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(analytics, "PAIRS_OF_A_TASK", 100)
    links = spark.range(20).select(F.col("id").alias("file_id")).crossJoin(spark.range(15).select(F.col("id").alias("disk_id")))
    found = analytics.disk_pair_overlap(empty_catalog(spark).with_tables(file_placements=links))
    assert re.search(r"hashpartitioning\(file_id#\d+L?, 22\)", found._jdf.queryExecution().toString())
    assert {tuple(r) for r in found.collect()} == {(a, b, 20) for b in range(15) for a in range(b)}
