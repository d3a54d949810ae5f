"""Files get disks with room for them, and stay without one only if nothing is large enough."""

from __future__ import annotations

import os

import numpy as np
import pytest

from diskledger.operators import allocation
from diskledger.operators.allocation import find_disks, find_other_disks
from diskledger.plans import writes
from diskledger.sources.catalog import new_location, read_catalog, read_log, table_path


def check_laws(found, sizes, free):
    """The free space left on each disk, after checking that every file is either placed where it fits or fits nowhere."""
    assert sorted((r.file_id, r.size_needed) for r in found) == sorted(sizes.items())
    left = dict(free)
    for r in found:
        if r.disk_id is not None:
            left[r.disk_id] -= r.size_needed
    assert min(left.values(), default=0) >= 0
    most = max(left.values(), default=-1)
    assert all(r.size_needed > most for r in found if r.disk_id is None)
    return left


def cases():
    rng = np.random.default_rng(3)
    yield "one large gap", [7] * 200 + [1] * 50, [1000] + [3] * 40
    yield "sizes just below the gaps", [99] * 120, [100] * 100
    yield "sizes just above half a gap", [51, 52, 53] * 40, [100] * 90
    yield "exact fits", [64, 32, 5, 5, 1], [64, 32, 10, 1]
    yield "far too little room", rng.integers(1, 2**20, 400).tolist(), rng.integers(0, 2**19, 30).tolist()
    yield "sizes of every magnitude", (2 ** rng.uniform(0, 31, 300)).astype(int).tolist(), (2 ** rng.uniform(0, 33, 60)).astype(int).tolist()
    yield "full disks", [0, 0, 0, 1], [0, 0]
    yield "no disks", [0, 5], []
    yield "no files", [], [5]


@pytest.mark.parametrize("sizes,free", [c[1:] for c in cases()], ids=[c[0] for c in cases()])
def test_files_without_a_disk_fit_nowhere(spark, sizes, free):
    files = spark.createDataFrame(list(enumerate(sizes)), "file_id long, size_needed long")
    disks = spark.createDataFrame(list(enumerate(free)), "disk_id long, free_space long")
    check_laws(find_disks(files, disks).collect(), dict(enumerate(sizes)), dict(enumerate(free)))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_unplaced_files_are_stored(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    target = new_location(spark, "test_unplaced")
    found = writes.place_unplaced_files(spark, folder, target).collect()
    c = read_catalog(spark, folder)
    links = [tuple(r) for r in c.file_placements.collect()]
    stored = {f for f, _ in links}
    sizes = {r.file_id: r.size_needed for r in c.files.collect() if r.file_id not in stored}
    left = check_laws(found, sizes, {r.disk_id: r.free_space for r in c.disks.collect()})
    new_disks = [tuple(r) for r in spark.read.parquet(table_path(target, "disks")).collect()]
    assert sorted(new_disks) == sorted((*r[:3], left[r.disk_id], r.cost_per_byte) for r in c.disks.collect())
    new_links = [tuple(r) for r in spark.read.parquet(table_path(target, "file_placements")).collect()]
    assert sorted(new_links) == sorted(links + [(r.file_id, r.disk_id) for r in found if r.disk_id is not None])


def check_moves(moves, held, sizes, free):
    """The free space left on each disk, after checking that copies go only where they may, and stay out only where they must."""
    left, holds = dict(free), set(held)
    for file, disk in moves:
        if disk is not None:
            assert (file, disk) not in holds
            holds.add((file, disk))
            left[disk] -= sizes[file]
    assert min(left.values(), default=0) >= 0
    for file in {f for f, d in moves if d is None}:
        assert all((file, d) in holds or room < sizes[file] for d, room in left.items())
    return left


@pytest.mark.parametrize("free", [[10_000, 60, 50], [40] * 12, [0, 7], []], ids=["one roomy disk that holds all", "tight", "nearly full", "none"])
def test_copies_move_to_disks_without_their_file(spark, free):
    rng = np.random.default_rng(4)
    sizes = dict(enumerate([0, 0, *rng.integers(1, 12, 40).tolist()]))
    held = [(f, 0) for f in sizes] if free else []
    leaving = [(f, d, sizes[f]) for f in sizes for d in (100, 101)]
    copies = spark.createDataFrame(leaving, "file_id long, disk_id long, size_needed long")
    disks = spark.createDataFrame(list(enumerate(free)), "disk_id long, free_space long")
    out = find_other_disks(copies, disks, spark.createDataFrame(held, "file_id long, disk_id long")).collect()
    assert sorted((r.file_id, r.disk_id, r.size_needed) for r in out) == sorted(leaving)
    check_moves([(r.file_id, r.new_disk_id) for r in out], held, sizes, dict(enumerate(free)))


def test_all_copies_of_a_file_find_disks_together(spark, monkeypatch):
    offers, offer = [], allocation._to_emptiest
    monkeypatch.setattr(allocation, "_to_emptiest", lambda *a: offers.append(1) or offer(*a))
    free = {d: 1000 if d else 1_000_000 for d in range(30)}
    held = [(0, 0), (0, 3), (1, 7)]
    leaving = [(f, 100 + d, 5) for f in range(3) for d in range(20)]
    copies = spark.createDataFrame(leaving, "file_id long, disk_id long, size_needed long")
    disks = spark.createDataFrame(list(free.items()), "disk_id long, free_space long")
    out = find_other_disks(copies, disks, spark.createDataFrame(held, "file_id long, disk_id long")).collect()
    assert len(out) == len(leaving) and all(r.new_disk_id is not None for r in out)
    check_moves([(r.file_id, r.new_disk_id) for r in out], held, {f: 5 for f in range(3)}, free)
    assert len(offers) == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_retired_disks_leave_their_files_to_others(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    target = new_location(spark, "test_retired")
    moves = [tuple(r) for r in writes.retire_disks(spark, folder, target).collect()]
    c = read_catalog(spark, folder)
    asked = {r.entity_id for r in read_log(spark, folder, "delete_requests").filter("entity = 'disk'").collect()}
    links = {tuple(r) for r in c.file_placements.collect()}
    held = {link for link in links if link[1] not in asked}
    assert moves and sorted(m[:2] for m in moves) == sorted(links - held)
    free = {r.disk_id: r.free_space for r in c.disks.collect() if r.disk_id not in asked}
    left = check_moves([(f, new) for f, _, new in moves], held, {r.file_id: r.size_needed for r in c.files.collect()}, free)

    def written(table):
        return sorted(tuple(r) for r in spark.read.parquet(table_path(target, table)).collect())

    assert written("disks") == sorted((*r[:3], left[r.disk_id], r.cost_per_byte) for r in c.disks.collect() if r.disk_id in left)
    assert written("file_placements") == sorted([*held, *((f, new) for f, _, new in moves if new is not None)])
    assert written("ram_attachments") == sorted(tuple(r) for r in c.ram_attachments.collect() if r.disk_id not in asked)
