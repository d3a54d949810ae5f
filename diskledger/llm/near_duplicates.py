"""Near-duplicate documents by ProbMinHash over word shingles.

1. Equal texts are counted once: the first document of each text stands for all.
2. Every text gets a signature. Each of its shingles sends "arrivals" at random
   times, the faster the greater its weight; a register keeps the shingle that
   arrived first. All shingles weigh the same, however often they repeat, so two
   signatures agree in a register with the Jaccard similarity that makes a link.
   Arrivals later than every register's first one cannot matter, so a text stops
   there.
3. Texts that agree in all registers of a band share a bucket. Each bucket's
   texts are compared with one of them, which joins most copies. What is still
   apart in a bucket is compared across its groups: pair by pair in a small
   bucket, and in a large one block by block, where a task compares all pairs of
   its blocks but returns one link for each text at most.
4. A pair is linked when the exact Jaccard similarity of its shingle sets is at
   least the threshold. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskledger.llm.links import components, hanging_together
from diskledger.llm.words import mix, shingles, slices
from diskledger.sources.catalog import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
SMALL_BUCKET = 32
BLOCK = 256

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _waits(state: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Exponential waiting times whose rates are the weights."""
    return -np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row per text: the shingle that came first in each register; 0 for a text without shingles."""
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    total = np.bincount(text, weight, texts)
    filled = total == 0
    # By this time all registers of a text have most likely been reached.
    until = registers * np.log(16 * registers) / np.maximum(total, 1e-300)
    with np.errstate(over="ignore"):
        state = mix(shingle + _STEP)
        time = _waits(state, weight)
        while not filled.all():
            live = np.flatnonzero(~filled[text] & (time < until[text]))
            while len(live):
                when, owner = time[live], text[live]
                slot = owner * registers + (mix(state[live] ^ _STEP) % np.uint64(registers)).astype(np.int64)
                np.minimum.at(first, slot, when)
                won = first[slot] == when
                kept[slot[won]] = shingle[live[won]]
                state[live] = mix(state[live] + _STEP)
                time[live] = when + _waits(state[live], weight[live])
                until = np.minimum(until, first.reshape(texts, registers).max(axis=1))
                live = live[time[live] < until[owner]]
            filled |= np.isfinite(first.reshape(texts, registers)).all(axis=1)
            until = np.where(filled, until, until * 2)
    return kept.reshape(texts, registers)


def text_buckets(texts: list[str], words: int = WORDS, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One row per text: the bucket of each band, as 64-bit integers."""
    out = np.empty((len(texts), bands), np.int64)
    for begin, some in slices(texts):
        text, shingle, _ = shingles(some, words)
        kept = signatures(text, shingle, np.ones(len(text)), len(some), bands * rows)
        with np.errstate(over="ignore"):
            bucket = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(some), bands))
            for row in range(rows):
                bucket = mix(bucket * _STEP + kept.reshape(len(some), bands, rows)[:, :, row])
        out[begin : begin + len(some)] = bucket.view(np.int64)
    return out


def jaccard(left: list[str], right: list[str], words: int = WORDS) -> np.ndarray:
    """The exact Jaccard similarity of the shingle sets of each pair of texts."""
    out = np.zeros(len(left))
    for begin, pairs in slices([a + "\n" + b for a, b in zip(left, right)]):
        some = range(begin, begin + len(pairs))
        a, ah, _ = shingles([left[i] for i in some], words)
        b, bh, _ = shingles([right[i] for i in some], words)
        shift = np.uint64(48)
        both = np.intersect1d((a.astype(np.uint64) << shift) | ah, (b.astype(np.uint64) << shift) | bh, assume_unique=True)
        shared = np.bincount((both >> shift).astype(np.int64), minlength=len(pairs))
        united = np.bincount(a, minlength=len(pairs)) + np.bincount(b, minlength=len(pairs)) - shared
        out[begin : begin + len(pairs)] = np.where(united > 0, shared / np.maximum(united, 1), 1.0)
    return out


def text_key(text: str | Column = "text") -> Column:
    """The digest by which equal texts are known; a null text counts as the empty one."""
    return F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _row_key(doc: str, text: str | Column = "text_key") -> Column:
    """One value for doc_id and text, by which rows are joined and repeated rows found in one shuffle."""
    return F.concat_ws(" ", text, F.col(doc).cast("long"))


def _texts_of(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """node, body for each node in ``wanted``."""
    first = nodes.join(wanted.distinct(), "node").select("node", _row_key("first_doc").alias("row"))
    bodies = docs.select(_row_key("doc_id", text_key()).alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    return materialize(bodies.join(first, "row").dropDuplicates(["row"]).select("node", "body"), "near_texts")


def _linked_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) of nodes whose texts are alike."""
    pairs = materialize(pairs, "near_pairs")
    texts = _texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), nodes, docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.loc[jaccard(rows["left"].tolist(), rows["right"].tolist(), words) >= similarity, ["a", "b"]]

    joined = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return materialize(joined.mapInPandas(compare, "a long, b long"), "near_links")


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets of numbers have at least this Jaccard similarity, as a square matrix."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, number, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = held > 1  # numbers in one set alone are shared by none
    owner, number = owner[often[number]], (np.cumsum(often) - 1)[number[often[number]]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), 8192):
        some = slice(*np.searchsorted(number, [first, first + 8192]))
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[some], number[some] - first] = 1
        shared += has @ has.T
    return shared >= similarity * (size[:, None] + size - shared) - 1e-3


def _linked_in_blocks(members: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) that hold together what is alike in the buckets of ``members`` (bucket, node, component, held)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets: list[bytes] = []
            for _, some in slices(rows["body"].tolist()):
                text, shingle, _ = shingles(some, words)
                edges = np.searchsorted(text, np.arange(len(some) + 1))
                short = (shingle & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                sets += [short[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pd.DataFrame({"node": rows["node"], "shingles": sets})

    sets = _texts_of(members.select("node"), nodes, docs).mapInPandas(cut, "node long, shingles binary")
    # Every two of a bucket's blocks meet in one group; a bucket of one block is a group by itself.
    blocks = F.ceil(F.col("held") / BLOCK)
    other = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: (b != F.col("block")) | (blocks == 1))
    groups = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(other))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, component = rows["node"].to_numpy(), rows["component"].to_numpy()
        if (component == component[0]).all():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        linked = alike([np.frombuffer(x, np.uint32) for x in rows["shingles"]], similarity)
        linked &= component[:, None] != component
        reached, _ = hanging_together(linked, ids, ids)
        return pd.DataFrame({"a": ids, "b": reached})[reached != ids]

    return materialize(
        groups.join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long").distinct(), "near_links"
    )


def near_duplicate_texts(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """One row per different text: text_key, class_text (that of its class), first_doc, class_doc, copies.

    ``docs`` has doc_id and text. ``first_doc`` is the smallest doc_id with the
    text, ``class_doc`` the smallest of the whole class and ``class_text`` the
    text it has. Texts without words are only like equal texts.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            buckets = text_buckets(part["body"].tolist(), words, bands, rows)
            yield pd.DataFrame({"text_key": part["text_key"], "doc_id": part["doc_id"], "buckets": list(buckets)})

    body = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("body"))
    signed = body.mapInPandas(sign, "text_key string, doc_id long, buckets array<long>")
    nodes = materialize(
        signed.groupBy("text_key")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id()),
        "near_nodes",
    )
    listed = nodes.filter(F.col("text_key") != F.md5(F.lit(""))).select("node", F.explode("buckets").alias("bucket"))
    shared = listed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    members = materialize(listed.join(shared, "bucket"), "near_buckets")
    to_first = members.filter("node != low").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked_pairs(to_first, nodes, docs, words, similarity)

    # Members of a bucket that are still in different groups may be alike among themselves.
    placed = members.join(components(links), "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("held"))
    apart = materialize(placed.join(mixed.filter("x < y AND held > 2").select("bucket", "held"), "bucket"), "near_mixed")
    small = apart.filter(F.col("held") <= SMALL_BUCKET)
    x, y = small.alias("x"), small.alias("y")
    across = (
        x.join(y, F.col("x.bucket") == F.col("y.bucket"))
        .filter("x.node < y.node AND x.component != y.component")
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
        .join(to_first, ["a", "b"], "left_anti")
    )
    large = apart.filter(F.col("held") > SMALL_BUCKET)
    links = links.unionByName(_linked_pairs(across, nodes, docs, words, similarity))
    group = components(links.unionByName(_linked_in_blocks(large, nodes, docs, words, similarity)))

    grouped = nodes.drop("buckets").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    head = grouped.groupBy("component").agg(F.min(F.struct("first_doc", "text_key")).alias("head"))
    return grouped.join(head, "component").select(
        "text_key", F.col("head.text_key").alias("class_text"), "first_doc", F.col("head.first_doc").alias("class_doc"), "copies"
    )


def near_duplicate_documents(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class), kept (whether the document is that one)."""
    classes = near_duplicate_texts(docs, **options).select("text_key", F.col("class_doc").alias("class_id"))
    return (
        docs.select("doc_id", text_key().alias("text_key"))
        .join(classes, "text_key")
        .select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document of each class, all columns as they are.

    The document with the smallest doc_id stays. Of repeated rows with that
    doc_id and text, one stays.
    """
    kept = near_duplicate_texts(docs, **options).filter("text_key = class_text").select(_row_key("first_doc").alias("__row"))
    keyed = docs.withColumn("text_key__", text_key()).withColumn("__row", _row_key("doc_id", "text_key__"))
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Classes of near-duplicate documents of ``<folder>/documents.parquet``."""
    return near_duplicate_documents(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
