"""How the placement log is folded: batch by batch, and without writing requests over and over."""

from __future__ import annotations

import pyarrow as pa

from diskledger.operators import placement
from diskledger.sources.catalog import empty_catalog

FILES = "file_id long, file_type string, size_needed long"
DISKS = "disk_id long, manufacturing_company string, speed long, free_space long, cost_per_byte long"


def test_a_disk_is_folded_across_batches():
    """Disk 1 has 10 free: file 7 (size 6) comes, comes again, goes, and leaves room for file 8."""
    rows = [(0, 1, 7, True, 6, True), (1, 1, 8, True, 6, False), (2, 1, 7, True, 6, True), (3, 1, 7, False, None, False), (4, 1, 8, True, 2**60, False), (5, 2, 7, True, 6, False)]
    fixed = {"stored_size": 6, "before": None, "found": False, "free0": 10, "settled_freed": 0, "placed0": False, "closes": False, "next_round": -1}
    types = {"before": pa.bool_(), "size": pa.int64(), "next_round": pa.int32()}

    def batch(part):
        columns = dict(zip(("seq", "disk_id", "file_id", "is_place", "size", "again"), map(list, zip(*part))))
        columns |= {name: [value] * len(part) for name, value in fixed.items()}
        return pa.RecordBatch.from_arrays([pa.array(v, types.get(k)) for k, v in columns.items()], list(columns))

    for length in (1, 2, 6):
        out = [r for b in placement.fold_requests(batch(rows[i : i + length]) for i in range(0, 6, length)) for r in b.to_pylist()]
        assert [r["status"] for r in out] == ["OK", "BAD_PARAMS", "ALREADY_EXISTS", "OK", "BAD_PARAMS", "OK"]
        assert [r["free_after"] for r in out] == [4, 4, 4, 10, 10, 4]


def test_requests_are_written_twice_at_most(spark, monkeypatch):
    """Once with what their links tell, and once more if their disk may run out of room."""
    written, materialize = [], placement.materialize

    def counted(df, *args, **kw):
        out = materialize(df, *args, **kw)
        written.append(out.count())
        return out

    monkeypatch.setattr(placement, "materialize", counted)
    files = spark.createDataFrame([(f, "t", 10) for f in range(1, 41)], FILES)
    disks = spark.createDataFrame([(1, "m", 1, 35, 1), (2, "m", 1, 1000, 1)], DISKS)
    log = spark.createDataFrame([(f, "place", f, 1 + f % 2, 10) for f in range(1, 41)], "seq long, action string, file_id long, disk_id long, size long")
    new, applied = placement.apply_placement_log(empty_catalog(spark).with_tables(files=files, disks=disks), log)
    assert applied.filter("status = 'OK'").count() == 23
    assert new.file_placements.count() == 23
    assert sum(written) <= 40 + 20 + disks.count()
