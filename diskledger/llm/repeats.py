"""Removing long passages that an earlier document has already.

1. Equal texts are found by digest. The one with the smallest doc_id stands for
   all; of the others nothing is new.
2. Winnowing chooses anchors: of all runs of 15 words in a stretch of 50, the one
   with the smallest hash. Equal stretches choose equal anchors, so documents that
   share a stretch meet when they are joined on anchors.
3. Around every anchor that several texts have, the match is extended both ways,
   to each stretch of 50 words that chose it. The earliest document with a stretch
   keeps it. A stretch is grouped by two hashes of 64 bits, so thousands of copies
   are never compared in pairs.
4. Stretches that overlap or touch form the maximal repeats, which are cut out.

"Earlier" means a smaller doc_id; rows without one come last. Everything is judged
on the texts as given, not on what is left of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskledger.llm.words import run_hashes, slices, word_hashes
from diskledger.sources.catalog import materialize

LENGTH = 50
ANCHOR = 15

_TEXT = ["text_key", "doc"]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours; shorter than ``values`` by ``width - 1``."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = np.minimum(values[:-step], values[step:])
        reached += step
    return values


def chosen_anchors(words: np.ndarray, text: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor that each stretch of ``length`` words chooses, and the index of the stretch's first word.

    Stretches that span two texts, or end after the last word, are left out.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = text[length - 1 :] == text[: len(text) - length + 1]
    # Runs that span two texts do occur here, but in no stretch that is kept.
    total = np.zeros(len(words) - anchor + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(anchor):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(total) + i]
    picks = _least(total ^ (total >> np.uint64(29)), length - anchor + 1)
    return picks[whole], np.flatnonzero(whole)


def _seeds(length: int, anchor: int):
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            anchors: list[np.ndarray] = []
            for _, some in slices(rows["text"].tolist()):
                words, text, _ = word_hashes(some)
                picks, at = chosen_anchors(words, text, length, anchor)
                edges = np.searchsorted(text[at], np.arange(len(some) + 1))
                anchors += [np.unique(picks[a:b]).view(np.int64) for a, b in zip(edges, edges[1:])]
            yield rows[_TEXT].assign(anchors=anchors)

    return choose


def _extended(length: int, anchor: int):
    half = length // 2

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first, some in slices(rows["text"].tolist()):
                part = rows.iloc[first : first + len(some)]
                words, text, _ = word_hashes(some)
                picks, at = chosen_anchors(words, text, length, anchor)
                edges = np.searchsorted(text[at], np.arange(len(some) + 1))
                shared = [np.isin(picks[a:b].view(np.int64), known) for a, b, known in zip(edges, edges[1:], part["anchors"])]
                at = at[np.concatenate(shared)]
                begins = np.searchsorted(text, np.arange(len(some)))
                owner = text[at]
                runs, ends = np.zeros((2, len(words)), np.uint64)
                for hashes, size in ((runs, half), (ends, length - half)):
                    found, where = run_hashes(words, text, size)
                    hashes[where] = found
                yield pd.DataFrame(
                    {
                        "head": runs[at].view(np.int64),
                        "tail": ends[at + half].view(np.int64),
                        "node": part["node"].to_numpy()[owner],
                        "doc": part["doc"].to_numpy()[owner],
                        "at": at - begins[owner],
                    }
                )

    return extend


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.unhex(F.md5(text)).alias("text_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), "doc_id", text.alias("text"))


def _earlier_stretches(keyed: DataFrame, length: int, anchor: int) -> DataFrame:
    """text_key, doc, starts for the first document of each text: its first words of stretches that an earlier one has."""
    seeds = keyed.select(*_TEXT, "text").mapInPandas(_seeds(length, anchor), "text_key binary, doc long, anchors array<long>")
    nodes = materialize(
        seeds.groupBy("text_key").agg(F.min("doc").alias("doc"), F.first("anchors").alias("anchors")).withColumn("node", F.monotonically_increasing_id()),
        "repeat_seeds",
    )
    listed = nodes.select("node", F.explode("anchors").alias("anchor"))
    # Written out, so that the joins below can split an anchor or a stretch that very many texts have.
    shared = materialize(listed.groupBy("anchor").agg(F.count("*").alias("held")).filter("held > 1").select("anchor"), "repeat_anchors")
    known = listed.join(shared, "anchor").groupBy("node").agg(F.collect_list("anchor").alias("anchors"))
    seeded = keyed.select(*_TEXT, "text").join(nodes.drop("anchors").join(known, "node"), _TEXT)
    stretches = materialize(
        seeded.mapInPandas(_extended(length, anchor), "head long, tail long, node long, doc long, at int"), "repeat_stretches"
    )
    ranges = stretches.groupBy("head", "tail").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    earliest = materialize(ranges.filter("first < last").drop("last"), "repeat_firsts")
    found = stretches.join(earliest, ["head", "tail"]).filter("first < doc").groupBy("node").agg(F.collect_set("at").alias("starts"))
    return nodes.drop("anchors").join(found, "node", "left").select(*_TEXT, "starts", F.lit(True).alias("first_of_text"))


def repeated_spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(first word, word after the last) of the maximal repeats that stretches starting at ``starts`` cover."""
    starts = np.sort(starts)
    apart = np.flatnonzero(np.diff(starts) > length)
    return [(int(a), int(b) + length) for a, b in zip(starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)])]


def without_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """One row per document: doc_id, n_words, spans (first, after: the words cut out), kept (the others, joined by one space).

    A word is cut out if it lies in ``length`` consecutive words that a document
    with a smaller doc_id has too. A null text counts as empty; texts shorter than
    ``length`` words keep all. Repeated rows with the same doc_id don't repeat each
    other; documents without doc_id come last.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, starts, first in zip(rows["text"], rows["starts"], rows["first_of_text"]):
                words = text.encode("utf-8", "replace").split()
                spans: list[tuple[int, int]] = []
                if not first:  # an earlier document has the same text
                    spans = [(0, len(words))] if len(words) >= length else []
                elif starts is not None:
                    spans = repeated_spans(np.asarray(starts), length)
                edges = [0, *(edge for span in spans for edge in span), len(words)]
                kept = b" ".join(word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b])
                out.append((len(words), [{"first": a, "after": b} for a, b in spans], kept.decode("utf-8")))
            n_words, found, texts = zip(*out) if out else ((), (), ())
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": n_words, "spans": found, "kept": texts}, index=rows.index)

    keyed = _keyed(docs)
    joined = keyed.join(_earlier_stretches(keyed, length, anchor), _TEXT, "left").select("doc_id", "text", "starts", "first_of_text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInPandas(cut, f"doc_id {doc_id}, n_words long, spans array<struct<first:int,after:int>>, kept string")


def document_repeats(spark, folder: str) -> DataFrame:
    """For each of ``<folder>/documents.parquet``: doc_id, n_words, n_removed and the digest of what is kept."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["after"] - s["first"])
    out = without_repeats(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
    return out.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
