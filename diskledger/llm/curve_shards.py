"""Shards cut from one Hilbert curve through several columns of metadata.

Each column is quantised into levels that hold about equally many rows; the
levels are a cell of a cube, and the curve visits all cells so that neighbours
on the curve are neighbours in the cube. Rows in curve order, cut into runs,
give shards that are narrow in every column at once: a reader who filters on
any of them skips most files by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskledger.llm.ranks import ranked

LEVEL_BITS = 4


def curve_index(levels: str, dimensions: int, bits: int = LEVEL_BITS) -> Column:
    """Place on the Hilbert curve of a cell given as the array column ``levels``.

    Works on the bits from the highest down: where an axis has the bit, the
    lower bits of the first axis are inverted, otherwise exchanged with those of
    that axis. A Gray code then orders the cells of each cube.
    """
    steps = ",".join(f"named_struct('bit', {1 << b}, 'axis', {a})" for b in range(bits - 1, 0, -1) for a in range(dimensions))
    turned = f"""aggregate(array({steps}), transform({levels}, v -> cast(v AS int)), (x, s) ->
        if((x[s.axis] & s.bit) != 0,
           transform(x, (v, k) -> if(k = 0, v ^ (s.bit - 1), v)),
           transform(x, (v, k) -> if(k = 0 OR k = s.axis, v ^ ((x[0] ^ x[s.axis]) & (s.bit - 1)), v))))"""
    grey = f"transform(sequence(1, {dimensions}), n -> aggregate(slice(turned, 1, n), 0, (g, v) -> g ^ v))"
    high = ",".join(str(1 << b) for b in range(bits - 1, 0, -1))
    flip = f"aggregate(array({high}), 0, (t, b) -> if((grey[{dimensions - 1}] & b) != 0, t ^ (b - 1), t))"
    woven = f"""aggregate(sequence({bits - 1}, 0, -1), 0L, (d, b) ->
        aggregate(grey, d, (e, v) -> e * 2 + (shiftright(v ^ flip, b) & 1)))"""
    # Each step is named once by an array of one element, so that none is computed twice.
    return F.expr(
        f"transform(array({turned}), turned -> transform(array({grey}), grey -> transform(array({flip}), flip -> {woven})[0])[0])[0]"
    )


def text_edges(rows: DataFrame, column: str, levels: int) -> list[str]:
    """Values of a text column that end its first ``levels`` - 1 levels, each with about equally many rows.

    A value with the rows of several levels stands there as often. Null counts as empty.
    """
    total = rows.count()
    if not total:
        return []
    values = rows.groupBy(F.coalesce(column, F.lit("")).alias("value")).agg(F.count("*").alias("held"))
    placed = ranked(values, ["value"]).withColumn("block", F.expr("rank DIV 65536"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("block").agg(F.sum("held").alias("sum"))  # one row for 65,536 values
    starts = blocks.select("block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    upto = F.col("start") + F.sum("held").over(Window.partitionBy("block").orderBy("rank"))
    ends = (
        placed.join(starts, "block")
        .withColumn("upto", upto)
        .select("value", F.expr(f"upto * {levels} DIV {total} - (upto - held) * {levels} DIV {total}").cast("int").alias("times"))
        .filter("times > 0")
        .collect()  # at most one row for each level
    )
    return sorted(r["value"] for r in ends for _ in range(r["times"]))[: levels - 1]


def on_curve(rows: DataFrame, dimensions: list[str], name: str = "curve", bits: int = LEVEL_BITS) -> DataFrame:
    """``rows`` with ``name``: each row's place on the curve through ``dimensions``.

    The bounds of the levels, 2**bits - 1 values a column, are quantiles over
    all rows, of numbers as of texts. Null comes first.
    """
    kinds = dict(rows.dtypes)
    texts = [c for c in dimensions if kinds[c] == "string"]
    values = {c: F.coalesce(c, F.lit("")) if c in texts else F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in dimensions}
    edges = {c: text_edges(rows, c, 2**bits) for c in texts}
    numbers = [c for c in dimensions if c not in texts]
    if numbers:
        shares = F.array(*(F.lit(i / 2**bits) for i in range(1, 2**bits)))
        found = rows.agg(*(F.percentile_approx(values[c], shares, F.lit(1000)) for c in numbers)).first()
        edges |= {c: list(own or []) for c, own in zip(numbers, found)}

    def level(c: str) -> Column:
        return F.size(F.filter(F.lit(edges[c]), lambda edge: edge < values[c])) if edges[c] else F.lit(0)

    return rows.withColumn("__levels", F.array(*map(level, dimensions))).withColumn(name, curve_index("__levels", len(dimensions), bits)).drop("__levels")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    The curve runs through source, language and length. Shards are runs of it
    whose row counts differ by one at most (the law "rows"); ``slot`` counts a
    shard's rows from 0 in curve order. ``size`` is the text's UTF-8 length plus
    16; a null text counts as empty. Equal texts of one source and language lie side
    by side; a large group of them spans several shards, since none may hold more than its share.
    ``grown_shard`` is null: this law moves rows between shards when one is added.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        "lang",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = ranked(on_curve(facts, ["source", "lang", "size"]), ["curve", "source", "lang", "size", "text_crc32", "doc_id"])
    total = placed.agg(F.count("*").alias("total"))
    return (
        placed.select("doc_id", "size", "text_crc32", "rank")
        .join(F.broadcast(total))  # one row
        .withColumn("shard", F.expr(f"cast(rank * {shards} DIV total AS int)"))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            "shard",
            (F.col("rank") - F.expr(f"(shard * total + {shards - 1}) DIV {shards}")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def write_in_curve_order(rows: DataFrame, dimensions: list[str], path: str, files: int) -> None:
    """Write ``rows`` to the new folder ``path`` as ``files`` runs of the curve through ``dimensions``."""
    ordered = on_curve(rows, dimensions, "__curve").withColumn("__tie", F.xxhash64(*rows.columns))
    ordered = ordered.repartitionByRange(files, "__curve", "__tie").sortWithinPartitions("__curve", "__tie")
    ordered.select(*rows.columns).write.parquet(path)


def document_shards(spark, folder: str) -> DataFrame:
    """All documents of ``<folder>/documents.parquet`` in 40 shards."""
    return shard_documents(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
