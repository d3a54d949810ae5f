"""Steps that jobs share: done once, and side by side where they don't depend on each other."""

from __future__ import annotations

import threading
from types import SimpleNamespace
from diskledger.sources.catalog import write_tables


def test_tables_are_written_side_by_side(spark, tmp_path):
    """Each write waits for the other one to begin."""
    both = threading.Barrier(2, timeout=20)
    table = SimpleNamespace(sparkSession=spark, write=SimpleNamespace(mode=lambda _: SimpleNamespace(parquet=lambda *_, **__: both.wait())))
    paths = write_tables({"files": table, "disks": table}, str(tmp_path))
    assert paths == {t: f"{tmp_path}/{t}.parquet" for t in ("files", "disks")}
