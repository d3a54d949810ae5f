"""Mixing sources to target weights, on an evenly spread schedule.

A source's documents are shuffled and laid end to end, up to three times over,
and cut into blocks of equally many words. The schedule is a row of slots. Slot
n takes the van der Corput point of n, and the source in whose share of the
interval [0, 1) it falls; a source's k-th slot reads its k-th block. Any stretch
of the schedule therefore holds the sources nearly in proportion.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskledger.llm.ranks import ranked, running_total
from diskledger.sources.catalog import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
REPEATS = 3
BLOCK = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Per source: source, place (from 0), source_size, target.

    ``sizes`` has source and size per document. Sources in code point order,
    null last, take ``weights`` in turn. The targets add up to all sizes; one
    that exceeds ``repeats`` times its source's size stops there, and the rest
    is shared out again by weight until none does.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = ranked(totals, [F.col("source").isNull(), "source"], "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(placed.withColumn("weight", weight), "mix_sources")
    # Words per unit of weight: every pass stops more sources, until it stays the same.
    limit, rate = F.col("source_size") * float(repeats), 0.0
    while True:
        full = limit <= F.col("weight") * rate
        left = sources.agg(
            F.sum(F.col("source_size") - F.when(full, limit).otherwise(0.0)).alias("words"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        new = left["words"] / left["weights"] if left["weights"] else rate
        if new <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * max(rate, new))).drop("weight")
        rate = new


def van_der_corput(n: str, bits: int) -> Column:
    """The ``bits`` bits of a whole number in reverse order.

    Over 2**bits this is the number's van der Corput point: any run of numbers is evenly spread over [0, 1).
    """
    return F.conv(F.reverse(F.lpad(F.bin(F.col(n)), bits, "0")), 2, 10).cast("long")


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """slot, place, block: which block of which source each slot reads.

    ``targets`` is the table of :func:`source_targets`. As many points as the next
    power of two lie at equal distances, no wider than one block's share, so every
    source draws a slot for each of its blocks. Slots that it draws beyond them are left out.
    """
    shares = running_total(
        targets.select("place", F.ceil(F.col("target") / block).cast("long").alias("blocks")), ["place"], "blocks", "from"
    )
    shares = materialize(shares, "mix_shares")
    blocks = int(shares.agg(F.sum("blocks")).first()[0] or 0)
    bits = max(1, (blocks - 1).bit_length())
    # The first of the points, in their own order, that a source draws.
    first = F.expr(f"(CAST(from AS DECIMAL(19)) * {1 << bits} + {max(0, blocks - 1)}) DIV {max(1, blocks)}")
    # Sources are found by equal join on coarse parts of the interval, so that their number does not matter.
    part = max(1, blocks // 1024)
    reach = (
        shares.filter("blocks > 0")
        .withColumn("first", first)
        .withColumn("part", F.explode(F.expr(f"sequence(from DIV {part}, (from + blocks - 1) DIV {part})")))
    )
    points = (
        targets.sparkSession.range(1 << bits if blocks else 0)
        .select(F.col("id").alias("slot"), van_der_corput("id", bits).alias("point"))
        .withColumn("at", F.expr(f"CAST(point AS DECIMAL(19)) * {blocks} DIV {1 << bits}"))
    )
    drawn = points.withColumn("part", F.expr(f"at DIV {part}")).join(reach, "part").filter("at >= from AND at < from + blocks")
    ordered = ranked(drawn.select("slot", "place", "first", "blocks"), ["place", "slot"])
    return ordered.withColumn("block", F.col("rank") - F.col("first")).filter("block < blocks").select("slot", "place", "block")


def mix_documents(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    repeats: int = REPEATS,
    block: int = BLOCK,
    seed: int = 0,
    row: str | None = None,
) -> DataFrame:
    """The pieces of documents that the slots of the schedule read, and every document that none reads.

    Columns: row (the column of ``docs`` that numbers its rows, or new numbers), doc_id, size, source_size,
    target, pass (from 0), slot, start, length. A piece is ``length`` words of
    the document from word ``start``. A document without pieces has one row with
    length 0 and no slot; so has one whose text is null or has no words. Repeated
    rows count as documents of their own. An empty table gives an empty mix.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    sized = materialize(
        docs.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")),
        "mix_sizes",
    )
    # Documents of all sources lie on one line; each source begins where those before it end.
    targets = materialize(running_total(source_targets(sized, weights, repeats), ["place"], "source_size", "begin"), "mix_targets")
    by_source = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    shuffled = by_source.withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "size"))
    laid = running_total(shuffled, ["place", "shuffle", "doc_id", "row"], "size", "upto")
    # The blocks of a source that hold this document, once per pass.
    held = (
        laid.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("from", F.col("upto") - F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.floor("target")))
        .filter("to > from")
        .withColumn("block", F.explode(F.expr(f"sequence(from DIV {block}, (to - 1) DIV {block})")))
        .withColumn("start", F.greatest(F.col("from"), F.col("block") * block) - F.col("from"))
        .withColumn("length", F.least(F.col("to") - F.col("from"), (F.col("block") + 1) * block - F.col("from")) - F.col("start"))
        .select("row", "pass", "place", "block", "start", "length")
    )
    pieces = schedule(targets, block).join(held, ["place", "block"]).drop("place", "block")
    return (
        laid.select("row", "doc_id", "size", "source_size", "target")
        .join(pieces, "row", "left")
        .withColumn("length", F.coalesce("length", F.lit(0)).cast("long"))
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """One row per document of a mix: doc_id, size, source_size, target, taken (words read, repeats counted)."""
    return (
        mix.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.sum("length").alias("taken"))
        .drop("row")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix reads them: a document stands as often as it is read, with all its columns.

    Rows follow the schedule, each at the slot that reads its first words, so that
    any stretch of the written files mixes the sources nearly in proportion.
    The last document that a source reads may be read in part; its text ends
    after the words that are read, and n_chars, if there is such a column, says
    its new length. Documents that the mix leaves out are gone.
    """
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "mix_documents")
    mix = mix_documents(numbered, row="__row", **options)
    reads = materialize(
        mix.filter("length > 0")
        .groupBy(F.col("row").alias("__row"), F.col("size").alias("__size"), "pass")
        .agg(F.sum("length").alias("__words"), F.min("slot").alias("__slot"))
        .drop("pass"),
        "mix_reads",
    )

    @F.pandas_udf("string")
    def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
        """Texts up to the end of their count-th word; null stays null."""
        return pd.Series(
            [t and t[: next(islice(re.finditer(WORD, t), n - 1, None)).end()] for t, n in zip(texts, counts)], dtype=object
        )

    read = numbered.join(reads, "__row")
    # Only texts that are cut go to Python.
    in_part = F.col("__words") < F.col("__size")
    read = read.withColumn("text", F.when(in_part, first_words(F.when(in_part, F.col("text")), "__words")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(dict(docs.dtypes)["n_chars"])
        read = read.withColumn("n_chars", F.when(in_part, length).otherwise(F.col("n_chars")))
    return read.repartitionByRange("__slot", "__row").sortWithinPartitions("__slot", "__row").select(*docs.columns)


def document_mix(spark, folder: str) -> DataFrame:
    """How many words of each document of ``<folder>/documents.parquet`` the mix takes."""
    return words_taken(mix_documents(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")))
