"""Reports on applied logs, compared with requests applied one at a time."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from diskledger.plans import writes
from tests.sequential_model import Model

FOLDERS = ["sf0.001", "odd"]


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def log_of(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet").drop_duplicates(subset=["seq"]).sort_values("seq")


@pytest.mark.parametrize("name", FOLDERS)
def test_history_follows_every_change_of_a_link(spark, name):
    folder = folder_of(name)
    model, log = Model.from_folder(folder), log_of(folder, "placement_requests")
    stays = {link: [[None, None]] for link in model.placements}
    for i, r in enumerate(log.itertuples()):
        link = (r.file_id, r.disk_id)
        before = link in model.placements
        model.apply("placement_requests", log[i : i + 1])
        if before and link not in model.placements:
            stays[link][-1][1] = r.seq
        elif not before and link in model.placements:
            stays.setdefault(link, []).append([r.seq, None])
    want = {(*link, n + 1): tuple(stay) for link, all_ in stays.items() for n, stay in enumerate(all_)}
    got = writes.placement_history(spark, folder).collect()
    assert {(r.file_id, r.disk_id, r.stay): (r.from_seq, r.until_seq) for r in got} == want and len(got) == len(want)


def short_of_room(folder: str, grown: dict[int, int]) -> dict[int, int]:
    """Requests per disk that find no room, with each disk ``grown`` by some bytes."""
    model, log = Model.from_folder(folder), log_of(folder, "placement_requests")
    for disk, space in grown.items():
        model.disks[disk][2] += space
    status = model.apply("placement_requests", log)
    short = log[log.seq.map(status).eq("BAD_PARAMS") & (log["size"] >= 0)]
    return short.groupby("disk_id").size().to_dict()


@pytest.mark.parametrize("name", FOLDERS)
def test_missing_space_is_just_enough(spark, name):
    folder = folder_of(name)
    got = {r.disk_id: r for r in writes.missing_disk_space(spark, folder).collect()}
    missing = {d: r.missing_space for d, r in got.items()}
    assert {d: r.rejected_requests for d, r in got.items() if r.rejected_requests} == short_of_room(folder, {})
    assert set(got) == set(Model.from_folder(folder).disks) and short_of_room(folder, missing) == {}
    one_less = short_of_room(folder, {d: m - 1 for d, m in missing.items() if m})
    assert set(one_less) == {d for d, m in missing.items() if m}
