"""Each write, applied as one batch, equals the same requests applied one at a time."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from diskledger.operators import attachment, deletes, ingest, placement
from diskledger.sources.catalog import empty_catalog, read_catalog, read_log
from tests.sequential_model import Model

CASES = [
    ("ingest_files", "file_requests", ingest.ingest_files, None),
    ("ingest_disks", "disk_requests", ingest.ingest_disks, None),
    ("ingest_rams", "ram_requests", ingest.ingest_rams, None),
    ("ingest_disk_file_pairs", "pair_requests", ingest.ingest_disk_file_pairs, None),
    ("apply_placement_log", "placement_requests", placement.apply_placement_log, None),
    ("place_files", "placement_requests", placement.place_files, ("action", "place")),
    ("unplace_files", "placement_requests", placement.unplace_files, ("action", "unplace")),
    ("apply_attachment_log", "attach_requests", attachment.apply_attachment_log, None),
    ("attach_rams", "attach_requests", attachment.attach_rams, ("action", "attach")),
    ("detach_rams", "attach_requests", attachment.detach_rams, ("action", "detach")),
    ("apply_delete_log", "delete_requests", deletes.apply_delete_log, None),
    ("delete_files", "delete_requests", deletes.delete_files, ("entity", "file")),
    ("delete_disks", "delete_requests", deletes.delete_disks, ("entity", "disk")),
    ("delete_rams", "delete_requests", deletes.delete_rams, ("entity", "ram")),
]


def catalog_rows(c) -> dict[str, list[tuple]]:
    """Entity tables as multisets; link tables as sets, since a link is a fact."""
    out = {}
    for name, df in c.tables().items():
        rows = [tuple(r) for r in df.collect()]
        out[name] = sorted(set(rows)) if name in ("file_placements", "ram_attachments") else sorted(rows)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,log,op,only", CASES, ids=[c[0] for c in CASES])
def test_batch_equals_sequence(spark, folder_name, name, log, op, only):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    model = Model.from_folder(folder)
    rows = pd.read_parquet(f"{folder}/{log}.parquet")
    if only:
        rows = rows[rows[only[0]] == only[1]]
    want = model.apply(log, rows)

    c = read_catalog(spark, folder)
    new, applied = op(c, read_log(spark, folder, log))
    got = {r["seq"]: r["status"] for r in applied.select("seq", "status").collect()}
    assert len(got) == applied.count()
    assert got == want
    assert catalog_rows(new) == model.table_rows()


def test_small_placement_scenario(spark):
    """10 free; sizes 6, 7, 4 give OK, BAD_PARAMS, OK and leave 0 free."""
    from diskledger.sources.catalog import Catalog
    from diskledger.sources.schemas import CATALOG_SCHEMAS, PLACEMENT_REQUESTS

    files = spark.createDataFrame([(1, "a", 6), (2, "a", 7), (3, "a", 4)], CATALOG_SCHEMAS["files"])
    disks = spark.createDataFrame([(1, "c", 1, 10, 1)], CATALOG_SCHEMAS["disks"])
    empty = {t: spark.createDataFrame([], CATALOG_SCHEMAS[t]) for t in ["rams", "file_placements", "ram_attachments"]}
    c = Catalog(files=files, disks=disks, **empty)
    reqs = spark.createDataFrame(
        [(1, "place", 1, 1, 6, None), (2, "place", 2, 1, 7, None), (3, "place", 3, 1, 4, None)],
        PLACEMENT_REQUESTS,
    )
    new, applied = placement.place_files(c, reqs, chunk_rows=1)
    assert {r.seq: r.status for r in applied.collect()} == {1: "OK", 2: "BAD_PARAMS", 3: "OK"}
    assert new.disks.select("free_space").first()[0] == 0


@pytest.mark.parametrize("chunk_rows", [7, 100])
def test_placement_chunks_match_one_chunk(spark, sf001, chunk_rows):
    """Splitting busy disks into many fold rounds gives the same answer."""
    c = read_catalog(spark, sf001)
    log = read_log(spark, sf001, "placement_requests")
    _, whole = placement.apply_placement_log(c, log)
    new, parts = placement.apply_placement_log(c, log, chunk_rows=chunk_rows)
    a = sorted((r.seq, r.status) for r in whole.select("seq", "status").collect())
    b = sorted((r.seq, r.status) for r in parts.select("seq", "status").collect())
    assert a == b
    model = Model.from_folder(sf001)
    model.apply("placement_requests", pd.read_parquet(f"{sf001}/placement_requests.parquet"))
    assert catalog_rows(new) == model.table_rows()


def test_pairs_chain(spark):
    """(disk 1, file 1), (1, 2), (2, 2) on an empty catalog give OK, ALREADY_EXISTS, OK."""
    from diskledger.sources.catalog import empty_catalog
    from diskledger.sources.schemas import PAIR_REQUESTS

    def d(i):
        return (i, "c", 1, 10, 1)

    def f(i):
        return (i, "t", 1)

    reqs = spark.createDataFrame(
        [(1, d(1), f(1), None), (2, d(1), f(2), None), (3, d(2), f(2), None)], PAIR_REQUESTS
    )
    new, applied = ingest.ingest_disk_file_pairs(empty_catalog(spark), reqs)
    assert {r.seq: r.status for r in applied.collect()} == {1: "OK", 2: "ALREADY_EXISTS", 3: "OK"}
    assert sorted(r.file_id for r in new.files.collect()) == [1, 2]
    assert sorted(r.disk_id for r in new.disks.filter(F.col("disk_id") > 0).collect()) == [1, 2]


def _pairs(spark, keys):
    """Requests for disk d and file f together, in the order of ``keys``."""
    from diskledger.sources.schemas import PAIR_REQUESTS

    return spark.createDataFrame([(i, (d, "c", 1, 10, 1), (f, "t", 1), None) for i, (d, f) in enumerate(keys)], PAIR_REQUESTS)


def _one_at_a_time(keys):
    disks, files, out = set(), set(), {}
    for i, (d, f) in enumerate(keys):
        out[i] = "OK" if d not in disks and f not in files else "ALREADY_EXISTS"
        if out[i] == "OK":
            disks.add(d)
            files.add(f)
    return out


def test_a_long_chain_of_pairs_needs_no_more_passes(spark):
    """Each request conflicts with the one before and the one after it."""
    from diskledger.sources.catalog import empty_catalog, materialize

    passes = {}
    for n in (10, 10_000):
        calls = []
        keys = [(1 + i // 2, 1 + (i + 1) // 2) for i in range(n)]
        _, applied = ingest.ingest_disk_file_pairs(
            empty_catalog(spark), _pairs(spark, keys), checkpoint=lambda df: calls.append(1) or materialize(df, "test-pairs")
        )
        assert {r.seq: r.status for r in applied.select("seq", "status").collect()} == _one_at_a_time(keys)
        passes[n] = len(calls)
    assert passes[10] == passes[10_000]


def test_groups_of_pairs_are_replayed_apart(spark):
    """Chains too long for one task together, one too long by itself, a disk and a file that many ask for."""
    from diskledger.sources.catalog import empty_catalog

    rng = np.random.default_rng(2)
    keys = [(100 * c + 1 + i // 2, 100 * c + 1 + (i + 1) // 2) for c in range(12) for i in range(9 if c else 60)]
    keys += [(5000, 6000 + i) for i in range(40)] + [(7000 + i, 6005) for i in range(40)]
    keys += [(int(a), int(b)) for a, b in rng.integers(8000, 8040, (80, 2))]
    keys = [keys[i] for i in rng.permutation(len(keys))]
    _, applied = ingest.ingest_disk_file_pairs(empty_catalog(spark), _pairs(spark, keys), replayed=15)
    assert {r.seq: r.status for r in applied.select("seq", "status").collect()} == _one_at_a_time(keys)


def test_placement_log_with_nothing_to_apply(spark, sf001):
    c = read_catalog(spark, sf001)
    log = read_log(spark, sf001, "placement_requests")
    assert placement.apply_placement_log(c, log.limit(0))[1].count() == 0
    ids = {"file_id": F.lit(None).cast("long"), "disk_id": F.lit(None).cast("long")}
    assert placement.apply_placement_log(c, log.withColumns(ids))[1].count() == log.select("seq").distinct().count()


def test_bounds_settle_a_crowded_disk(spark, monkeypatch):
    """One disk near its limit, with repeated, unfitting and faulty requests, against one at a time."""
    from diskledger.sources.catalog import empty_catalog
    from diskledger.sources.schemas import CATALOG_SCHEMAS, PLACEMENT_REQUESTS

    rng = np.random.default_rng(4)
    folded = []
    fold = placement._fold_in_rounds
    monkeypatch.setattr(placement, "STRETCH", 50)
    monkeypatch.setattr(placement, "_fold_in_rounds", lambda live, rows: folded.append(live.count()) or fold(live, rows))
    sizes = {f: int(s) for f, s in enumerate(rng.integers(0, 200, 120), 1)}
    free = {1: 3000, 2: 400}
    model = Model(files={f: ("a", s) for f, s in sizes.items()}, disks={d: ["c", 1, n, 1] for d, n in free.items()})
    model.placements = {(f, 1) for f in range(1, 20)}
    log = []
    for seq in range(1500):
        f, d = int(rng.integers(1, 121)), int(rng.choice([1, 1, 1, 2]))
        size = [sizes[f], sizes[f], sizes[f] + 5, None, -3, 2**62][int(rng.choice(6, p=[0.6, 0.2, 0.1, 0.04, 0.03, 0.03]))]
        log.append((seq, str(rng.choice(["place", "unplace"], p=[0.6, 0.4])), f, d, size, None))

    def table(name, rows):
        return spark.createDataFrame(rows, CATALOG_SCHEMAS[name])

    c = empty_catalog(spark).with_tables(
        files=table("files", [(f, "a", s) for f, s in sizes.items()]),
        disks=table("disks", [(d, "c", 1, n, 1) for d, n in free.items()]),
        file_placements=table("file_placements", sorted(model.placements)),
    )
    columns = ["seq", "action", "file_id", "disk_id", "size", "requested_at"]
    want = {r[0]: model._one("placement_requests", dict(zip(columns, r))) for r in log}
    for chunk_rows in (500, 64, placement.CHUNK_ROWS):
        new, applied = placement.apply_placement_log(c, spark.createDataFrame(log, PLACEMENT_REQUESTS), chunk_rows=chunk_rows)
        assert {r.seq: r.status for r in applied.select("seq", "status").collect()} == want
        assert catalog_rows(new) == model.table_rows()
    assert 0 < folded[0] == folded[1] < folded[2] <= len(log)


def test_only_crowded_disks_are_settled_by_bounds(spark, monkeypatch):
    bounded, settle = set(), placement._settled_by_bounds
    monkeypatch.setattr(placement, "_settled_by_bounds", lambda live: bounded.update(r.disk_id for r in live.collect()) or settle(live))
    files = spark.createDataFrame([(f, "t", 10) for f in range(1, 14)], "file_id long, file_type string, size_needed long")
    disks = spark.createDataFrame([(1, "m", 1, 35, 1), (2, "m", 1, 15, 1)], "disk_id long, manufacturing_company string, speed long, free_space long, cost_per_byte long")
    asked = [(f, 1) for f in range(1, 14)] + [(f, 2) for f in range(1, 4)]
    log = spark.createDataFrame([(seq, "place", f, d, 10) for seq, (f, d) in enumerate(asked)], "seq long, action string, file_id long, disk_id long, size long")
    new, applied = placement.apply_placement_log(empty_catalog(spark).with_tables(files=files, disks=disks), log, chunk_rows=12)
    assert sorted(r.seq for r in applied.filter("status = 'OK'").collect()) == [0, 1, 2, 13]
    assert {r.disk_id: r.free_space for r in new.disks.collect()} == {1: 5, 2: 5}
    assert bounded == {1}


def test_placements_are_only_looked_up_for_deletes_without_a_size(spark, monkeypatch):
    from diskledger.sources.schemas import CATALOG_SCHEMAS

    tables = {"disks": [(1, "c", 1, 9, 1)], "files": [(i, "a", 5) for i in (1, 2, 3)], "file_placements": [(1, 1), (2, 1)]}
    c = empty_catalog(spark).with_tables(**{t: spark.createDataFrame(r, CATALOG_SCHEMAS[t]) for t, r in tables.items()})
    requests = [(1, "file", 1, 5), (2, "file", 2, None), (3, "file", 3, -1), (4, "file", 2, 4), (5, "file", 2, None)]
    written, materialize = {}, deletes.materialize
    monkeypatch.setattr(deletes, "materialize", lambda df, job: written.setdefault(job, materialize(df, job)))
    new, applied = deletes.apply_delete_log(c, spark.createDataFrame(requests, "seq long, entity string, entity_id long, size long"))
    assert {r.seq: r.status for r in applied.collect()} == {1: "OK", 2: "BAD_PARAMS", 3: "OK", 4: "OK", 5: "OK"}
    assert new.files.count() == new.file_placements.count() == 0 and new.disks.first().free_space == 18
    assert {r.file_id for r in written["delete-unsized"].collect()} == {2, 3}
