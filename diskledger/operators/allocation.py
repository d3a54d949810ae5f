"""Finding a disk with room for many files at once.

Files are not tried one by one. Each pass lays all of them out beside the free
space of all disks:

1. A disk's free space is split into blocks, one for each binary digit of its
   size. A file needs a block of its size rounded up to a power of two. With
   blocks and files both in descending order, every file starts at a multiple of
   its rounded size, so it never straddles two blocks, and its position alone
   names the block: files and blocks meet in an equi-join.
2. Rounding leaves room over. Files still without a disk, smallest first, are
   paired with the disks, emptiest first; a pair holds if the file fits. No file
   left over then fits a disk that got none.

A pass that leaves files over uses up about half of the blocks they could have had,
so the number of passes grows with the digits of the largest free space, not with
the number of files. It ends when no remaining file fits anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskledger.operators.placement import freed_before
from diskledger.sources.catalog import Catalog, materialize

_PLACE = "_place"
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above these


def _numbered(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``df`` with ``name``: each row's position from 0 in ``order``, found without gathering the table in one task."""
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_PLACE, F.monotonically_increasing_id()), "numbered"
    )
    part = F.shiftright(_PLACE, _PARTITION_BITS).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = placed.groupBy(part).count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = F.col(_PLACE) - F.shiftleft("_part", _PARTITION_BITS)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, inside + F.col("_start"))
        .drop("_part", "_start", _PLACE)
    )


def _counts(df: DataFrame, digit: str) -> dict[int, int]:
    """Rows for each digit, of which there are at most 63."""
    return {r[digit]: r["count"] for r in df.groupBy(digit).count().collect()}


def _in_blocks(files: DataFrame, disks: DataFrame) -> DataFrame:
    """``files`` with a disk for those that get a block of its free space."""
    own_digits = F.expr("filter(sequence(0, 62), d -> (shiftright(free_space, d) & 1) = 1)")
    blocks = _numbered(disks.select("disk_id", F.explode(own_digits).alias("digit")), [F.desc("digit"), "disk_id"], "block")
    # The number of binary digits of size - 1 is the exponent of the next power of two.
    rounded = F.when(F.col("size_needed") == 1, 0).otherwise(F.length(F.bin(F.col("size_needed") - 1)))
    ranked = _numbered(files.withColumn("digit", rounded), [F.desc("digit"), "file_id"], "rank")
    held, wanted = _counts(blocks, "digit"), _counts(ranked, "digit")

    # All blocks on one line: where those of each size end and begin, and how many come before them.
    sizes, line, passed = [], 0, 0
    for d in sorted(held, reverse=True):
        after = line + (held[d] << d)
        sizes.append(F.struct(F.lit(after).alias("after"), F.lit(line).alias("begin"), F.lit(passed).alias("passed"), F.lit(d).alias("digit")))
        line, passed = after, passed + held[d]
    # The files beside them, as many of each size as blocks large enough have room for.
    runs, line, passed = [], 0, 0
    for d in sorted(wanted, reverse=True):
        fitting = min(wanted[d], (sum(n << e for e, n in held.items() if e >= d) - line) >> d)
        runs.append((d, passed, passed + fitting, line))
        line, passed = line + (fitting << d), passed + wanted[d]

    lines = files.sparkSession.createDataFrame(runs, "digit int, passed long, upto long, line long")
    placed = (
        ranked.join(F.broadcast(lines), "digit")
        .filter("rank < upto")
        .withColumn("at", F.expr("line + shiftleft(rank - passed, digit)"))
        .withColumn("size", F.get(F.filter(F.array(*sizes), lambda s: F.col("at") < s["after"]), F.lit(0)))
        .select("file_id", F.expr("size.passed + shiftright(at - size.begin, size.digit)").alias("block"))
        .join(blocks.select("block", "disk_id"), "block")
        .select("file_id", "disk_id")
    )
    return files.join(placed, "file_id", "left")


def _in_pairs(files: DataFrame, disks: DataFrame) -> DataFrame:
    """``files`` with a disk for those that fit the disk of their rank: smallest file, emptiest disk first."""
    files = _numbered(files.select("file_id", "size_needed"), ["size_needed", "file_id"], "_rank")
    disks = _numbered(disks.select("disk_id", "free_space"), [F.desc("free_space"), "disk_id"], "_rank")
    return files.join(disks, "_rank", "left").select(
        "file_id", "size_needed", F.when(F.col("size_needed") <= F.col("free_space"), F.col("disk_id")).alias("disk_id")
    )


def _less(disks: DataFrame, placed: DataFrame) -> DataFrame:
    """``disks`` (disk_id, free_space) without the space that ``placed`` files take."""
    taken = placed.groupBy("disk_id").agg(F.sum("size_needed").alias("_taken"))
    return disks.join(taken, "disk_id", "left").select("disk_id", (F.col("free_space") - F.coalesce("_taken", F.lit(0))).alias("free_space"))


def find_disks(files: DataFrame, disks: DataFrame) -> DataFrame:
    """file_id, size_needed, disk_id: a disk with room for each of ``files``, or null.

    ``files`` has file_id and size_needed, ``disks`` disk_id and free_space. The
    files given to a disk fit its free space together. A file gets none only if it
    is larger than what is then free on any disk; a file without size always gets
    one if there are disks.
    """
    files = files.select("file_id", "size_needed")
    free = materialize(disks.select("disk_id", "free_space"), "allocation_free")
    numbers = _numbered(free.select("disk_id"), ["disk_id"], "_number")
    many = numbers.count()
    spread = F.pmod(F.xxhash64("file_id"), F.lit(max(1, many))).alias("_number")
    settled = [files.filter("size_needed = 0").select("file_id", "size_needed", spread).join(numbers, "_number", "left").drop("_number")]
    waiting = files.filter("size_needed > 0")
    passes = 0
    while True:
        most = free.agg(F.max("free_space")).first()[0] or 0
        settled.append(waiting.filter(F.col("size_needed") > most).withColumn("disk_id", F.lit(None).cast("long")))
        waiting = waiting.filter(F.col("size_needed") <= most)
        if waiting.isEmpty():
            break
        step = _in_pairs if passes % 2 else _in_blocks
        tried = materialize(step(waiting, free.filter("free_space > 0")), "allocation_pass")
        placed = tried.filter("disk_id IS NOT NULL").select("file_id", "size_needed", "disk_id")
        settled.append(placed)
        free = materialize(_less(free, placed), "allocation_free")
        waiting = tried.filter("disk_id IS NULL").select("file_id", "size_needed")
        passes += 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def place_unplaced_files(c: Catalog) -> tuple[Catalog, DataFrame]:
    """Give every file that is stored nowhere a disk with room for it.

    Returns the new catalog and one row per such file: file_id, size_needed,
    disk_id (null if no disk has room).
    """
    nowhere = c.files.join(c.file_placements.select("file_id"), "file_id", "left_anti")
    found = materialize(find_disks(nowhere, c.disks), "unplaced-files")
    placed = found.filter("disk_id IS NOT NULL")
    links = c.file_placements.select("file_id", "disk_id").unionByName(placed.select("file_id", "disk_id"))
    disks = c.disks.drop("free_space").join(_less(c.disks.select("disk_id", "free_space"), placed), "disk_id")
    return c.with_tables(file_placements=links, disks=disks.select(*c.disks.columns)), found


def _to_emptiest(copies: DataFrame, free: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Offer the copies of each file the emptiest disks that lack it, a disk each.

    Returns the copies that disks take, smallest first while they fit, and all
    copies that could still go somewhere: for the others, no disk with room is left that lacks their file.
    """
    ranks = materialize(_numbered(free, [F.desc("free_space"), "disk_id"], "rank"), "disks_by_room")
    # Of a file's disks in ascending rank, the one with i before it has rank - i disks without the file
    # before it. A copy with n copies before it gets the disk that has n of these before it.
    by_rank, by_copy = (Window.partitionBy("file_id").orderBy(c) for c in ("rank", "copy"))
    no_copy = [F.lit(None).cast("long").alias(c) for c in ("copy", "size_needed")]
    passed = (
        held.join(copies.select("file_id").distinct(), "file_id", "left_semi")
        .join(ranks.select("disk_id", "rank"), "disk_id")
        .select("file_id", (F.col("rank") - F.row_number().over(by_rank) + 1).alias("lacking"), *no_copy)
    )
    in_order = Window.partitionBy("file_id").orderBy("lacking", F.col("copy").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    offered = materialize(
        copies.select("file_id", (F.row_number().over(by_copy) - 1).cast("long").alias("lacking"), "copy", "size_needed")
        .unionByName(passed)
        .withColumn("rank", F.col("lacking") + F.count_if(F.col("copy").isNull()).over(in_order))
        .filter("copy IS NOT NULL")
        .join(ranks, "rank")
        .filter("size_needed <= free_space"),
        "offered_disks",
    )
    in_turn = _numbered(offered, ["disk_id", "size_needed", "copy"], "seq")
    taken = freed_before(in_turn.withColumn("before", F.col("size_needed")), ["before"]).filter("before + size_needed <= free_space")
    return taken, offered.select(*copies.columns)


def find_other_disks(copies: DataFrame, disks: DataFrame, held: DataFrame) -> DataFrame:
    """file_id, disk_id, size_needed, new_disk_id: another disk for each copy of a file, or null.

    ``copies`` has file_id, disk_id and size_needed, ``disks`` those to choose from
    with their free_space, ``held`` the files (file_id, disk_id) on them, each once. No disk gets
    a file twice. A copy gets none only if, in the end, every disk without the file has too little space.

    Room is found for all copies at once, whatever the disks hold; few copies
    then meet their own file. These are offered the emptiest disk that lacks it, and what
    that disk can't take goes through both steps again.
    """
    copies = materialize(_numbered(copies.select("file_id", "disk_id", "size_needed"), ["disk_id", "file_id"], "copy"), "copies")
    waiting = copies.select("copy", "file_id", "size_needed")
    free = materialize(disks.select("disk_id", "free_space"), "allocation_free")
    moved = copies.sparkSession.createDataFrame([], "copy long, new_disk_id long")
    at_once = True
    while not waiting.isEmpty():
        if at_once:
            found = find_disks(waiting.select(F.col("copy").alias("file_id"), "size_needed"), free).filter("disk_id IS NOT NULL")
            taken = (
                found.select(F.col("file_id").alias("copy"), "disk_id")
                .join(waiting, "copy")
                .join(held, ["file_id", "disk_id"], "left_anti")
                .dropDuplicates(["file_id", "disk_id"])
            )
        else:
            taken, waiting = _to_emptiest(waiting, free, held)
        taken = materialize(taken.select("copy", "file_id", "disk_id", "size_needed"), "moved_copies")
        moved = moved.unionByName(taken.select("copy", F.col("disk_id").alias("new_disk_id")))
        held = held.unionByName(taken.select("file_id", "disk_id"))
        free = materialize(_less(free, taken), "allocation_free")
        waiting = materialize(waiting.join(taken.select("copy"), "copy", "left_anti"), "waiting_copies")
        at_once = not at_once
    return copies.join(moved, "copy", "left").drop("copy")


def retire_disks(c: Catalog, requests: DataFrame) -> tuple[Catalog, DataFrame]:
    """Move the files off all disks that ``requests`` ask to delete, then delete those disks.

    Returns the new catalog and one row per file on a deleted disk: file_id,
    disk_id, size_needed, new_disk_id (null if no other disk can take it).
    """
    asked = requests.filter("entity = 'disk'").select(F.col("entity_id").alias("disk_id")).dropna().distinct()
    staying = c.disks.join(asked, "disk_id", "left_anti")
    links = c.file_placements.select("file_id", "disk_id").distinct()
    held = materialize(links.join(asked, "disk_id", "left_anti").select("file_id", "disk_id"), "staying_links")
    leaving = links.join(asked, "disk_id", "left_semi").join(c.files.select("file_id", "size_needed"), "file_id")
    moves = materialize(find_other_disks(leaving, staying, held), "retired_copies")
    taken = moves.dropna(subset="new_disk_id").select("file_id", F.col("new_disk_id").alias("disk_id"), "size_needed")
    disks = staying.drop("free_space").join(_less(staying.select("disk_id", "free_space"), taken), "disk_id")
    new = c.with_tables(
        disks=disks.select(*c.disks.columns),
        file_placements=held.unionByName(taken.select("file_id", "disk_id")),
        ram_attachments=c.ram_attachments.join(asked, "disk_id", "left_anti").select(*c.ram_attachments.columns),
    )
    return new, moves
