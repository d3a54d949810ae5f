"""Capacity-checked file placement, applied in seq order.

A place request links a file to a disk and debits the declared size when it
fits the disk's *current* free space; an unplace removes a link and refunds
the file's stored size. Whether a request fits depends on every earlier
request on the same disk, so the capacity logic is an ordered fold per disk.

Plan:

1. Requests, file sizes and stored links meet by file, so each is shuffled once. There it
   shows which requests name an unknown file, and what every link's requests find if
   no disk runs out of room.
2. A disk whose free space covers every size asked of it can refuse nothing
   for lack of room, so what its requests find is known from there.
3. If one of the other disks has more requests than a task folds at a time, then on it and all that come near it running sums of the least and the most that earlier
   requests can have freed give the lowest and highest free space at each request.
   A size below the one fits, a size above the other doesn't. That settles links,
   which narrows the sums for a second pass. A crowded disk is cut into stretches of
   seq for this, so many tasks share it.
4. What is still open is folded in seq order. A task takes its disks one after the other,
   request by request, and only remembers the links that are asked about again. On
   a disk with more than ``chunk_rows`` open requests, round r folds the r-th chunk. Each
   outcome is written once, under the round in which its link is asked about next; that round
   reads only what is kept for it, and the free space that the round before it left.
5. New placements and balances are derived from the outcomes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskledger.functions.rules import fits_int32, one_row_per_seq
from diskledger.sources.catalog import Catalog, materialize, new_location
from diskledger.sources.schemas import ALREADY_EXISTS, BAD_PARAMS, ERROR, NOT_EXISTS, OK

CHUNK_ROWS = 4_000_000
STRETCH = 100_000  # seq values whose requests on one disk are summed in one task
PASSES = 2

# The fold runs in Python workers; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_ROUND = -1
_OUTCOME = (
    "seq long, disk_id long, file_id long, placed0 boolean, closes boolean, status string, effective boolean, "
    "freed long, placed_after boolean"
)
_OUTCOME_COLUMNS = [column.split()[0] for column in _OUTCOME.split(", ")]
_FOLD_OUT = f"{_OUTCOME}, free_after long, next_round int"


def fold_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the requests of one disk after the other, each disk's in seq order.

    Input columns: seq, disk_id, file_id, is_place, size (nullable),
    stored_size, before (whether the link is there; null if that depends on its
    request before this one), found (link state at the start), free0 (free space
    at the start), settled_freed
    (space freed before this request by those that are not folded), again (whether a
    later request here asks about the link), placed0, closes, next_round. Output: status,
    the space the request freed (negative if it took some), the link state, and the
    free space after it without ``settled_freed``.
    """
    disk, free = None, 0
    placed: dict[int, bool] = {}
    columns = ["disk_id", "file_id", "is_place", "size", "stored_size", "before", "found", "free0", "settled_freed", "again"]
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [], [])
        for disk_id, file_id, is_place, size, stored_size, known, found, free0, settled, again in zip(*(batch[c].to_pylist() for c in columns)):
            if disk_id != disk:
                disk, free = disk_id, free0
                placed.clear()
            before = placed.pop(file_id, found) if known is None else known
            status, freed, after = OK, 0, before
            if not is_place:
                freed, after = (stored_size if before else 0), False
            elif before:
                status = ALREADY_EXISTS
            elif size is None:
                status = ERROR
            elif size < 0 or size > free + settled:
                status = BAD_PARAMS
            else:
                freed, after = -size, True
            free += freed
            if again:
                placed[file_id] = after
            for values, value in zip(out, (status, before != after, freed, after, free)):
                values.append(value)
        kept = [batch[c] for c in ("seq", "disk_id", "file_id", "placed0", "closes")]
        folded = [pa.array(v, t) for v, t in zip(out, (pa.string(), pa.bool_(), pa.int64(), pa.bool_(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([*kept, *folded, batch["next_round"]], [*_OUTCOME_COLUMNS, "free_after", "next_round"])


def _in_rounds(live: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``round``, with at most ``chunk_rows`` requests per disk and round,
    and ``next_round``, that of the link's next request (``NO_ROUND``: none).

    No two requests share a seq, so a stretch of ``width`` seq values holds at
    most that many. Counting the stretches before each gives its round without
    sorting a crowded disk's requests in one task.
    """
    width = max(1, chunk_rows // 16)
    live = live.withColumn("_from", F.col("seq") - F.pmod("seq", F.lit(width)))
    earlier = Window.partitionBy("disk_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    rounds = (
        live.groupBy("disk_id", "_from")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("disk_id", "_from", F.expr(f"int(_before div {chunk_rows - width + 1})").alias("round"))
    )
    link = Window.partitionBy("disk_id", "file_id").orderBy("seq")
    return (
        live.join(rounds, ["disk_id", "_from"])
        .withColumn("next_round", F.lead("round", 1, NO_ROUND).over(link))
        .drop("_from")
    )


def _outcomes(rows: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """The outcomes, with the columns ``also``, of requests for which it is known whether the link is there (``before``) and the size ``fits``."""
    accepted = F.col("is_place") & ~F.col("before") & F.coalesce(F.col("fits") & (F.col("size") >= 0), F.lit(False))
    return (
        rows.withColumn(
            "status",
            F.when(~F.col("is_place") | accepted, F.lit(OK))
            .when(F.col("before"), F.lit(ALREADY_EXISTS))
            .when(F.col("size").isNull(), F.lit(ERROR))
            .otherwise(F.lit(BAD_PARAMS)),
        )
        .withColumn("placed_after", F.col("is_place") & (F.col("before") | accepted))
        .withColumn("effective", F.col("before") != F.col("placed_after"))
        .withColumn(
            "freed",
            F.when(~F.col("effective"), F.lit(0)).when(F.col("is_place"), -F.col("size")).otherwise(F.col("stored_size")),
        )
        .select(*dict.fromkeys([*_OUTCOME_COLUMNS, *also]))
    )


def _with_links(rows: DataFrame, *apart: str) -> DataFrame:
    """Add ``before``, whether the link is there when its request comes, and ``closes``, whether that is the link's last.

    ``rows`` has ``fits``, which is null if the disk's free space decides and is not
    known; ``before`` is null if it depends on such a request. Requests that differ in a
    column of ``apart`` don't see each other.
    """
    link = Window.partitionBy("file_id", "disk_id", *apart).orderBy("seq")
    past = link.rowsBetween(Window.unboundedPreceding, -1)
    sized = F.col("is_place") & F.coalesce(F.col("size") >= 0, F.lit(False))
    # The state a request leaves, whatever it finds; null if it leaves what it finds, or may do so.
    leaves = F.when(~F.col("is_place"), F.lit(False)).when(sized & F.col("fits"), F.lit(True))
    unsure = F.when(sized & F.col("fits").isNull(), F.col("seq"))
    return (
        rows.withColumn("_leaves", leaves)
        .withColumn("_left", F.coalesce(F.last("_leaves", ignorenulls=True).over(past), F.col("placed0")))
        .withColumn("_left_at", F.last(F.when(F.col("_leaves").isNotNull(), F.col("seq")), ignorenulls=True).over(past))
        .withColumn("_unsure_at", F.last(unsure, ignorenulls=True).over(past))
        .withColumn("closes", F.lead("seq").over(link).isNull())
        .withColumn(
            "before",
            F.when(F.col("_left"), F.lit(True)).when(
                F.col("_unsure_at").isNull() | (F.col("_unsure_at") < F.col("_left_at")), F.lit(False)
            ),
        )
        .drop("_leaves", "_left", "_left_at", "_unsure_at")
    )


def freed_before(rows: DataFrame, amounts: list[str]) -> DataFrame:
    """Replace each of ``amounts`` by its sum over the disk's earlier requests, stretch by stretch."""
    rows = rows.withColumn("_from", F.col("seq") - F.pmod("seq", F.lit(STRETCH)))
    earlier = Window.partitionBy("disk_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("disk_id", "_from").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("disk_id", "_from").agg(*(F.sum(a).alias(f"_{a}") for a in amounts))
    totals = totals.select("disk_id", "_from", *(F.coalesce(F.sum(f"_{a}").over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts))
    sums = {a: F.col(f"_{a}") + F.coalesce(F.sum(a).over(inside), F.lit(0)) for a in amounts}
    return rows.join(totals, ["disk_id", "_from"]).withColumns(sums).drop("_from", *(f"_{a}" for a in amounts))


def _settled_by_bounds(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outcomes that bounds on the free space settle, and the other requests, ready to be folded."""
    wide = "decimal(38,0)"  # declared sizes are unchecked, so their sum may be of any magnitude
    size, stored, zero = F.col("size").cast(wide), F.col("stored_size").cast(wide), F.lit(0).cast(wide)
    sized = F.col("is_place") & F.coalesce(F.col("size") >= 0, F.lit(False))
    rows = live.withColumns({"fits": F.lit(None).cast("boolean"), "before": F.lit(None).cast("boolean")})
    for _ in range(PASSES):
        # What a request frees at least and at most, by what is known of it.
        may_place = sized & ~F.coalesce("before", F.lit(False)) & F.coalesce("fits", F.lit(True))
        places = may_place & F.coalesce(~F.col("before") & F.col("fits"), F.lit(False))
        refund = F.when(F.col("before"), stored)
        least = F.when(may_place, -size).when(F.col("is_place") | ~F.col("before"), zero).otherwise(F.coalesce(refund, F.least(stored, zero)))
        most = F.when(places, -size).when(F.col("is_place") | ~F.col("before"), zero).otherwise(F.coalesce(refund, F.greatest(stored, zero)))
        rows = freed_before(rows.withColumns({"least": least, "most": most}), ["least", "most"])
        fits = F.when(size <= F.col("free0") + F.col("least"), F.lit(True)).when(size > F.col("free0") + F.col("most"), F.lit(False))
        rows = _with_links(rows.withColumn("fits", fits)).drop("least", "most")
        rows = materialize(rows, "placement-bounds")
    known = F.col("before").isNotNull() & (~sized | F.col("before") | F.col("fits").isNotNull())
    rows = rows.withColumn("settled", known)
    settled = materialize(_outcomes(rows.filter("settled")), "placement-settled")
    freed = settled.select("seq", F.col("freed").alias("settled_freed"))
    summed = freed_before(rows.join(freed, "seq", "left").fillna(0, ["settled_freed"]), ["settled_freed"])
    return settled, materialize(summed.filter("NOT settled").drop("fits", "settled"), "placement-open")


def _folded(batch: DataFrame) -> DataFrame:
    return batch.repartition("disk_id").sortWithinPartitions("disk_id", "seq").mapInArrow(fold_requests, _FOLD_OUT)


def _fold_in_rounds(live: DataFrame, chunk_rows: int) -> DataFrame:
    """Outcomes of the requests that bounds leave open, folded in seq order."""
    spark = live.sparkSession
    most = live.groupBy("disk_id").count().agg(F.max("count")).first()[0]
    if most is None:
        return spark.createDataFrame([], _OUTCOME)
    if most <= chunk_rows:
        whole = live.withColumns({"found": F.col("placed0"), "again": ~F.col("closes"), "next_round": F.lit(NO_ROUND)})
        return materialize(_folded(whole).select(*_OUTCOME_COLUMNS), "placement-folded")
    chunks = materialize(_in_rounds(live, chunk_rows), "placement-chunks", partition_by=["round"])
    last = chunks.agg(F.max("round")).first()[0]
    root = new_location(spark, "placement-rounds")

    def outcomes() -> DataFrame:
        return spark.read.schema(f"{_FOLD_OUT}, round int").parquet(root)

    for r in range(last + 1):
        batch = chunks.filter(F.col("round") == r).drop("round")
        batch = batch.withColumns({"found": F.col("placed0"), "again": F.col("next_round") == r})
        if r:
            # Rounds follow each other without a gap on every disk.
            free = outcomes().filter(F.col("round") == r - 1).groupBy("disk_id").agg(F.max_by("free_after", "seq").alias("free0"))
            links = outcomes().filter((F.col("round") < r) & (F.col("next_round") == r))
            batch = (
                batch.drop("free0")
                .join(free, "disk_id")
                .join(links.select("disk_id", "file_id", "placed_after"), ["disk_id", "file_id"], "left")
                .withColumn("found", F.coalesce("placed_after", "placed0"))
                .drop("placed_after")
            )
        _folded(batch).write.partitionBy("next_round").parquet(f"{root}/round={r}")
    return outcomes().select(*_OUTCOME_COLUMNS)


def requests_by_link(c: Catalog, requests: DataFrame) -> DataFrame:
    """The log, one row per distinct seq, with what is known without the disks' free space.

    Adds ``stored_size`` and ``placed0`` (whether the link is stored), ``status`` if the ids settle it
    whatever disks there are, and, for the other requests, ``before`` and ``closes`` as they
    are if every disk has room.
    """
    req = one_row_per_seq(requests)
    is_place = F.col("action") == "place"
    ids_ok = F.col("file_id").isNotNull() & F.col("disk_id").isNotNull()
    in_range = fits_int32(F.col("file_id")) & fits_int32(F.col("disk_id"))
    unknown = F.col("stored_size").isNull()
    files = c.files.select("file_id", F.col("size_needed").alias("stored_size"))
    held = c.file_placements.repartition("file_id").groupBy("file_id").agg(F.collect_set("disk_id").alias("_held"))
    rows = (
        req.join(files, "file_id", "left")
        .join(held, "file_id", "left")
        .withColumn("placed0", F.coalesce(F.array_contains("_held", F.col("disk_id")), F.lit(False)))
        .withColumn(
            "status",
            F.when(is_place & ~(ids_ok & in_range), F.lit(ERROR))
            .when(is_place & unknown, F.lit(NOT_EXISTS))
            .when(~is_place & (~ids_ok | unknown), F.lit(OK)),
        )
        .withColumns({"is_place": is_place, "fits": F.lit(True), "_settled": F.col("status").isNotNull()})
    )
    linked = _with_links(rows, "_settled")
    return materialize(linked.select(*req.columns, "stored_size", "placed0", "status", "before", "closes"), "placement-links")


def apply_placement_log(
    c: Catalog,
    requests: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    by_link: DataFrame | None = None,
) -> tuple[Catalog, DataFrame]:
    """Apply place and unplace requests in seq order.

    Returns the new catalog and one row per distinct seq with the request's
    columns, ``status``, ``effective`` (the request changed its disk) and
    ``freed`` (the space it freed there; negative if it took some). ``by_link`` is
    what :func:`requests_by_link` gives for the same links and requests, if it is there already.
    """
    by_link = requests_by_link(c, requests) if by_link is None else by_link
    columns = requests.columns
    is_place = F.col("action") == "place"
    asked = F.when(is_place & (F.col("size") >= 0), F.col("size")).otherwise(F.lit(0)).cast("decimal(38,0)")
    wanted = by_link.filter("status IS NULL").groupBy("disk_id").agg(
        F.sum(asked).alias("asked"), F.min("stored_size").alias("least"), F.count(F.lit(1)).alias("requests")
    )
    disks = materialize(
        c.disks.select("disk_id", F.col("free_space").alias("free0"))
        .join(wanted, "disk_id")
        .select("disk_id", "free0", "requests", ((F.col("asked") <= F.col("free0")) & (F.col("least") >= 0)).alias("roomy")),
        "placement-disks",
    )
    waiting = by_link.filter("status IS NULL").drop("status").withColumn("is_place", is_place)
    roomy = waiting.withColumn("fits", F.lit(True)).join(disks.filter("roomy").select("disk_id"), "disk_id", "left_semi")
    tight = waiting.join(disks.filter("NOT roomy").select("disk_id", "free0"), "disk_id")
    live = tight.select("seq", "disk_id", "file_id", "is_place", "size", "stored_size", "free0", "placed0", "closes")
    # Bounds take several passes over the requests, which only pay off on disks with long folds.
    long_folds = disks.filter(~F.col("roomy") & (F.col("requests") > chunk_rows // 4))
    crowded = long_folds.select("disk_id")
    unsettled = {"before": F.lit(None).cast("boolean"), "settled_freed": F.lit(0).cast("long")}
    settled = None
    if long_folds.filter(F.col("requests") > chunk_rows).isEmpty():
        waits = live.withColumns(unsettled)
    else:
        settled, waits = _settled_by_bounds(live.join(F.broadcast(crowded), "disk_id", "left_semi"))
        waits = waits.unionByName(live.join(F.broadcast(crowded), "disk_id", "left_anti").withColumns(unsettled))
    folded = _fold_in_rounds(waits, chunk_rows)
    folded = folded if settled is None else folded.unionByName(settled)

    found = ["status", "effective", "freed"]
    nothing = [F.lit(False).alias("effective"), F.lit(0).cast("long").alias("freed")]
    no_disk = waiting.join(disks.select("disk_id"), "disk_id", "left_anti")
    applied = (
        by_link.filter("status IS NOT NULL").select(*columns, "status", *nothing)
        .unionByName(no_disk.select(*columns, F.when(is_place, F.lit(NOT_EXISTS)).otherwise(F.lit(OK)).alias("status"), *nothing))
        .unionByName(_outcomes(roomy, columns).select(*columns, *found))
        .unionByName(tight.select(*columns).join(folded.select("seq", *found), "seq"))
    )

    outcomes = _outcomes(roomy).unionByName(folded)
    freed = outcomes.groupBy("disk_id").agg(F.sum("freed").alias("_freed"))
    new_disks = (
        c.disks.join(freed, "disk_id", "left")
        .withColumn("free_space", F.col("free_space") + F.coalesce("_freed", F.lit(0)))
        .select(*c.disks.columns)
    )
    # One row per stored link, even if the stored table repeats one.
    stored = c.file_placements.select("file_id", "disk_id").dropDuplicates()
    moved = outcomes.filter(F.col("closes") & (F.col("placed0") != F.col("placed_after")))
    new_links = stored.join(moved.filter("placed0").select("file_id", "disk_id"), ["file_id", "disk_id"], "left_anti").unionByName(
        moved.filter("placed_after").select("file_id", "disk_id")
    )
    return c.with_tables(file_placements=new_links, disks=new_disks), applied


def place_files(c: Catalog, requests: DataFrame, **kw) -> tuple[Catalog, DataFrame]:
    """Place requests only, each seeing the free space left by earlier ones."""
    return apply_placement_log(c, requests.filter(F.col("action") == "place"), **kw)


def unplace_files(c: Catalog, requests: DataFrame, **kw) -> tuple[Catalog, DataFrame]:
    """Unplace requests only; a removed link refunds the file's stored size."""
    return apply_placement_log(c, requests.filter(F.col("action") == "unplace"), **kw)
