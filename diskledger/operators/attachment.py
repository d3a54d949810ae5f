"""Attaching RAM modules to disks, and detaching them, in seq order.

A link's state depends only on the requests for that (ram, disk) pair: after
any accepted-or-refused attach of existing parents the pair is attached, after
any detach it is not. So the state a request sees is fixed by the previous
state-setting request of the same pair (a ``lag`` over the pair's requests),
or by the stored link when there is none. No fold and no capacity are
involved, so everything is windows and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskledger.functions.rules import fits_int32, one_row_per_seq
from diskledger.sources.catalog import Catalog
from diskledger.sources.schemas import ALREADY_EXISTS, ERROR, NOT_EXISTS, OK


def apply_attachment_log(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """Apply attach and detach requests in seq order.

    Returns the new catalog and one row per distinct seq with the request's
    columns and ``status``.
    """
    req = one_row_per_seq(requests)
    is_attach = F.col("action") == "attach"
    ids_ok = F.col("ram_id").isNotNull() & F.col("disk_id").isNotNull()
    in_range = fits_int32(F.col("ram_id")) & fits_int32(F.col("disk_id"))
    rams = c.rams.select("ram_id", F.lit(True).alias("_ram"))
    disks = c.disks.select("disk_id", F.lit(True).alias("_disk"))
    stored = c.ram_attachments.select("ram_id", "disk_id").dropDuplicates().withColumn("_stored", F.lit(True))

    r = (
        req.join(rams, "ram_id", "left")
        .join(disks, "disk_id", "left")
        .join(stored, ["ram_id", "disk_id"], "left")
        .withColumn("_exists", F.col("_ram").isNotNull() & F.col("_disk").isNotNull())
        .withColumn("_stored", F.coalesce("_stored", F.lit(False)))
        .withColumn(
            "_static",
            F.when(is_attach & ~(ids_ok & in_range), F.lit(ERROR))
            .when(~is_attach & ~ids_ok, F.lit(ERROR))
            .when(is_attach & ~F.col("_exists"), F.lit(NOT_EXISTS)),
        )
    )
    # Requests that set the pair's state: valid attaches of existing parents, and detaches.
    setting = r.filter(F.col("_static").isNull())
    w = Window.partitionBy("ram_id", "disk_id").orderBy("seq")
    dynamic = (
        setting.withColumn("_prev", F.lag("action").over(w))
        .withColumn("_before", F.when(F.col("_prev").isNull(), F.col("_stored")).otherwise(F.col("_prev") == "attach"))
        .withColumn(
            "status",
            F.when(is_attach, F.when(F.col("_before"), F.lit(ALREADY_EXISTS)).otherwise(F.lit(OK))).otherwise(
                F.when(F.col("_before"), F.lit(OK)).otherwise(F.lit(NOT_EXISTS))
            ),
        )
    )
    applied = r.filter(F.col("_static").isNotNull()).select(*req.columns, F.col("_static").alias("status")).unionByName(
        dynamic.select(*req.columns, "status")
    )
    last = (
        setting.groupBy("ram_id", "disk_id")
        .agg(F.max_by("action", "seq").alias("_last"))
    )
    links = (
        c.ram_attachments.join(last, ["ram_id", "disk_id"], "left_anti")
        .unionByName(last.filter(F.col("_last") == "attach").select("ram_id", "disk_id"))
    )
    return c.with_tables(ram_attachments=links), applied


def attach_rams(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """Attach requests only."""
    return apply_attachment_log(c, requests.filter(F.col("action") == "attach"))


def detach_rams(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """Detach requests only."""
    return apply_attachment_log(c, requests.filter(F.col("action") == "detach"))
