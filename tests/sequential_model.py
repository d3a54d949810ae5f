"""A plain-Python catalog that applies requests one at a time.

This is the brute-force statement of every write's rules, used to check the
Spark operators: feed both the same tables and logs, compare statuses and the
resulting tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pandas as pd

I32 = (-(2**31), 2**31 - 1)


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x.item() if hasattr(x, "item") else x


def _fits(x) -> bool:
    return x is None or I32[0] <= x <= I32[1]


@dataclass
class Model:
    files: dict = field(default_factory=dict)  # id -> (type, size)
    disks: dict = field(default_factory=dict)  # id -> [company, speed, free, cost]
    rams: dict = field(default_factory=dict)  # id -> (size, company)
    placements: set = field(default_factory=set)  # (file, disk)
    attachments: set = field(default_factory=set)  # (ram, disk)

    @classmethod
    def from_folder(cls, folder: str) -> Model:
        m = cls()
        for r in pd.read_parquet(f"{folder}/files.parquet").itertuples(index=False):
            m.files[r.file_id] = (r.file_type, r.size_needed)
        for r in pd.read_parquet(f"{folder}/disks.parquet").itertuples(index=False):
            m.disks[r.disk_id] = [r.manufacturing_company, r.speed, r.free_space, r.cost_per_byte]
        for r in pd.read_parquet(f"{folder}/rams.parquet").itertuples(index=False):
            m.rams[r.ram_id] = (r.ram_size, r.company)
        m.placements = set(map(tuple, pd.read_parquet(f"{folder}/file_placements.parquet")[["file_id", "disk_id"]].values.tolist()))
        m.attachments = set(map(tuple, pd.read_parquet(f"{folder}/ram_attachments.parquet")[["ram_id", "disk_id"]].values.tolist()))
        return m

    # --- inserts ---------------------------------------------------------

    def add_file(self, fid, ftype, size):
        if not (_fits(fid) and _fits(size)):
            return "ERROR"
        if fid is None or ftype is None or size is None or fid <= 0 or size < 0:
            return "BAD_PARAMS"
        if fid in self.files:
            return "ALREADY_EXISTS"
        self.files[fid] = (ftype, size)
        return "OK"

    def add_disk(self, did, company, speed, free, cost):
        if not all(_fits(x) for x in (did, speed, free, cost)):
            return "ERROR"
        if None in (did, company, speed, free, cost) or did <= 0 or speed <= 0 or cost <= 0 or free < 0:
            return "BAD_PARAMS"
        if did in self.disks:
            return "ALREADY_EXISTS"
        self.disks[did] = [company, speed, free, cost]
        return "OK"

    def add_ram(self, rid, size, company):
        if not (_fits(rid) and _fits(size)):
            return "ERROR"
        if None in (rid, size, company) or rid <= 0 or size <= 0:
            return "BAD_PARAMS"
        if rid in self.rams:
            return "ALREADY_EXISTS"
        self.rams[rid] = (size, company)
        return "OK"

    def add_pair(self, disk, file):
        def disk_ok():
            if disk is None:
                return False
            vals = [disk.get(k) for k in ("disk_id", "manufacturing_company", "speed", "free_space", "cost_per_byte")]
            if any(v is None for v in vals):
                return False
            did, _, speed, free, cost = vals
            return all(_fits(x) for x in (did, speed, free, cost)) and did > 0 and speed > 0 and cost > 0 and free >= 0

        def file_ok():
            if file is None:
                return False
            vals = [file.get(k) for k in ("file_id", "file_type", "size_needed")]
            if any(v is None for v in vals):
                return False
            fid, _, size = vals
            return _fits(fid) and _fits(size) and fid > 0 and size >= 0

        if not disk_ok():
            return "ERROR"
        if disk["disk_id"] in self.disks:
            return "ALREADY_EXISTS"
        if not file_ok():
            return "ERROR"
        if file["file_id"] in self.files:
            return "ALREADY_EXISTS"
        self.disks[disk["disk_id"]] = [disk["manufacturing_company"], disk["speed"], disk["free_space"], disk["cost_per_byte"]]
        self.files[file["file_id"]] = (file["file_type"], file["size_needed"])
        return "OK"

    # --- links -----------------------------------------------------------

    def place(self, fid, did, size):
        if fid is None or did is None or not (_fits(fid) and _fits(did)):
            return "ERROR"
        if (fid, did) in self.placements:
            return "ALREADY_EXISTS"
        if fid not in self.files or did not in self.disks:
            return "NOT_EXISTS"
        if size is None:
            return "ERROR"
        if size < 0 or size > self.disks[did][2]:
            return "BAD_PARAMS"
        self.placements.add((fid, did))
        self.disks[did][2] -= size
        return "OK"

    def unplace(self, fid, did):
        if (fid, did) in self.placements:
            self.placements.discard((fid, did))
            self.disks[did][2] += self.files[fid][1]
        return "OK"

    def attach(self, rid, did):
        if rid is None or did is None or not (_fits(rid) and _fits(did)):
            return "ERROR"
        if (rid, did) in self.attachments:
            return "ALREADY_EXISTS"
        if rid not in self.rams or did not in self.disks:
            return "NOT_EXISTS"
        self.attachments.add((rid, did))
        return "OK"

    def detach(self, rid, did):
        if rid is None or did is None:
            return "ERROR"
        if (rid, did) in self.attachments:
            self.attachments.discard((rid, did))
            return "OK"
        return "NOT_EXISTS"

    # --- deletes ---------------------------------------------------------

    def delete_file(self, fid, size):
        if fid is None or fid not in self.files:
            return "OK"
        holders = [d for (f, d) in self.placements if f == fid]
        if holders and (size is None or size < 0):
            return "BAD_PARAMS"
        for d in holders:
            self.disks[d][2] += size
            self.placements.discard((fid, d))
        del self.files[fid]
        return "OK"

    def delete_disk(self, did):
        if did is None or did not in self.disks:
            return "NOT_EXISTS"
        del self.disks[did]
        self.placements = {p for p in self.placements if p[1] != did}
        self.attachments = {a for a in self.attachments if a[1] != did}
        return "OK"

    def delete_ram(self, rid):
        if rid is None or rid not in self.rams:
            return "NOT_EXISTS"
        del self.rams[rid]
        self.attachments = {a for a in self.attachments if a[0] != rid}
        return "OK"

    # --- logs ------------------------------------------------------------

    def apply(self, log: str, rows: pd.DataFrame) -> dict[int, str]:
        """Apply one request log (any row order, repeats allowed); return status per seq."""
        rows = rows.drop_duplicates(subset=["seq"]).sort_values("seq")
        out = {}
        for r in rows.to_dict("records"):
            r = {k: (v if isinstance(v, dict) else _v(v)) for k, v in r.items()}
            out[r["seq"]] = self._one(log, r)
        return out

    def _one(self, log, r):
        if log == "file_requests":
            return self.add_file(r["file_id"], r["file_type"], r["size_needed"])
        if log == "disk_requests":
            return self.add_disk(r["disk_id"], r["manufacturing_company"], r["speed"], r["free_space"], r["cost_per_byte"])
        if log == "ram_requests":
            return self.add_ram(r["ram_id"], r["ram_size"], r["company"])
        if log == "pair_requests":
            def clean(s):
                return None if s is None else {k: _v(v) for k, v in s.items()}
            return self.add_pair(clean(r["disk"]), clean(r["file"]))
        if log == "placement_requests":
            if r["action"] == "place":
                return self.place(r["file_id"], r["disk_id"], r["size"])
            return self.unplace(r["file_id"], r["disk_id"])
        if log == "attach_requests":
            if r["action"] == "attach":
                return self.attach(r["ram_id"], r["disk_id"])
            return self.detach(r["ram_id"], r["disk_id"])
        if log == "delete_requests":
            if r["entity"] == "file":
                return self.delete_file(r["entity_id"], r["size"])
            if r["entity"] == "disk":
                return self.delete_disk(r["entity_id"])
            return self.delete_ram(r["entity_id"])
        raise ValueError(log)

    # --- views for comparison -------------------------------------------

    def table_rows(self) -> dict[str, list[tuple]]:
        return {
            "files": sorted((k, *v) for k, v in self.files.items()),
            "disks": sorted((k, *v) for k, v in self.disks.items()),
            "rams": sorted((k, *v) for k, v in self.rams.items()),
            "file_placements": sorted(self.placements),
            "ram_attachments": sorted(self.attachments),
        }


NIGHTLY_ORDER = [
    "disk_requests",
    "ram_requests",
    "file_requests",
    "pair_requests",
    "placement_requests",
    "attach_requests",
    "delete_requests",
]
