"""Licence wordings in documents, also when slightly changed.

An index leads from every run of three words of the wordings to its places. All
runs of a document are looked up there. Wordings so short that the changes allowed
could touch each of these runs are indexed by shorter ones. Hits near one diagonal
of (place in the document, place in the wording) make a candidate, if enough of the
wording's words are there in any order. An alignment within a band around that
diagonal says how many of them are there in order, and where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskledger.llm.licence_texts import LICENCE_TEXTS
from diskledger.llm.words import LETTERS_ONLY, run_hashes, slices, word_hashes

RUN = 3
COVERAGE = 0.8


def run_length(words: int, coverage: float) -> int:
    """The longest run, up to ``RUN``, of which one stays whole wherever the words that may be missing stand."""
    missing = int((1 - coverage) * words + 1e-9)
    return next((n for n in range(RUN, 1, -1) if words - n + 1 > n * missing), 1)


@dataclass(frozen=True)
class LicenceIndex:
    """Names and words of the wordings; their runs, sorted by hash, with wording and place.

    ``known`` has every word of the wordings once, ``counts`` how often each
    wording has each of them, with a last column for all other words.
    """

    names: list[str]
    words: list[np.ndarray]
    lengths: list[int]
    runs: np.ndarray
    wording: np.ndarray
    place: np.ndarray
    known: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build(texts: list[tuple[str, str]], coverage: float = COVERAGE) -> LicenceIndex:
        words, lengths, runs, places = [], [], [], []
        for _, text in texts:
            own, owner, _ = word_hashes([text], LETTERS_ONLY)
            lengths.append(run_length(len(own), coverage))
            hashes, at = run_hashes(own, owner, lengths[-1])
            words.append(own)
            runs.append(hashes)
            places.append(at)
        wording = np.repeat(np.arange(len(texts)), [len(r) for r in runs])
        order = np.argsort(np.concatenate(runs), kind="stable")
        known = np.unique(np.concatenate(words))
        counts = np.stack([np.bincount(np.searchsorted(known, own), minlength=len(known) + 1) for own in words]).astype(np.int32)
        return LicenceIndex(
            [name for name, _ in texts], words, sorted(set(lengths)), np.concatenate(runs)[order], wording[order], np.concatenate(places)[order], known, counts
        )

    def number(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in ``known``, or its length for other words."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, at, len(self.known))

    def hits(self, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rows of text, wording and diagonal: one column for every run that ``words`` and a wording share."""
        found = []
        for length in self.lengths:
            runs, at = run_hashes(words, owner, length)
            low = np.searchsorted(self.runs, runs)
            hit = np.flatnonzero(self.runs[np.minimum(low, len(self.runs) - 1)] == runs)
            many = np.searchsorted(self.runs, runs[hit], side="right") - low[hit]
            entry = np.arange(many.sum()) + np.repeat(low[hit] - np.cumsum(many) + many, many)
            first = np.repeat(at[hit], many)
            found.append(np.stack([owner[first], self.wording[entry], first - self.place[entry]]))
        return np.concatenate(found, axis=1)


def align(wording: np.ndarray, words: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
    """Most words that ``words`` has in common with ``wording`` in order, and the first and last of them in ``words``.

    Word i of the wording may only meet words from i + first to i + last.
    """
    width = last - first + 1
    table = np.zeros((len(wording) + 1, width + 1), np.int32)
    places = np.arange(width) + first
    for i, word in enumerate(wording):
        at = places + i
        inside = (at >= 0) & (at < len(words))
        equal = np.zeros(width, np.int32)
        equal[inside] = words[at[inside]] == word
        # A column is a diagonal: the word above in the same row of words is one column to the right.
        table[i + 1, :width] = np.maximum.accumulate(np.maximum(table[i, :width] + equal, table[i, 1:]))
        table[i + 1, width] = 0
    i, j = len(wording), int(np.argmax(table[-1, :width]))
    matched = int(table[-1, j])
    begin = end = -1
    while i and table[i, j]:
        here = table[i, j]
        if j and table[i, j - 1] == here:
            j -= 1
        elif table[i - 1, j + 1] == here and j + 1 < width:
            i, j = i - 1, j + 1
        else:
            at = i - 1 + first + j
            if table[i - 1, j] < here:
                begin, end = at, max(end, at)
            i -= 1
    return matched, begin, end


def _band(words: int) -> int:
    return 2 + words // 10


def _candidates(words: np.ndarray, owner: np.ndarray, index: LicenceIndex, coverage: float) -> list[tuple[int, int, int]]:
    """(text, wording, diagonal) in order, without those around which too few of the wording's words stand."""
    text, wording, diagonal = index.hits(words, owner)
    number = index.number(words)
    first, last = np.searchsorted(owner, text), np.searchsorted(owner, text, side="right")
    size = np.array([len(w) for w in index.words])
    begin = np.clip(diagonal - _band(size[wording]), first, last)
    end = np.clip(diagonal + size[wording] + 2 * _band(size[wording]), first, last)
    likely = end - begin >= coverage * size[wording] - 1e-9
    for n in np.unique(wording[likely]):
        some = np.flatnonzero(likely & (wording == n))
        there = np.concatenate(([0], np.cumsum(index.counts[n][number] > 0)))
        likely[some] = there[end[some]] - there[begin[some]] >= coverage * size[n] - 1e-9
    out, previous = [], None
    for k in np.flatnonzero(likely)[np.lexsort((diagonal[likely], wording[likely], text[likely]))]:
        at = (int(text[k]), int(wording[k]), int(diagonal[k]))
        if previous and previous[:2] == at[:2] and at[2] <= previous[2] + _band(int(size[at[1]])):
            continue  # the alignment around the earlier diagonal has seen it
        previous = at
        held = np.bincount(number[begin[k] : end[k]], minlength=len(index.known) + 1)
        if np.minimum(held, index.counts[at[1]]).sum() >= coverage * size[at[1]] - 1e-9:
            out.append(at)
    return out


def _family(licence: str) -> str:
    """A licence's name without its version."""
    return re.sub(r"-\d+(\.\d+)*$", "", licence)


def find_licences(texts: list[str], index: LicenceIndex, coverage: float = COVERAGE) -> list[tuple]:
    """(text index, licence, coverage, start, end) of every wording found; offsets are code points."""
    out = []
    for offset, some in slices(texts):
        words, owner, byte = word_hashes(some, LETTERS_ONLY)
        found = []
        for text, n, diagonal in _candidates(words, owner, index, coverage):
            wording = index.words[n]
            band = _band(len(wording))
            first, last = np.searchsorted(owner, [text, text + 1])
            matched, begin, end = align(wording, words[first:last], diagonal - int(first) - band, diagonal - int(first) + 2 * band)
            if matched >= coverage * len(wording) - 1e-9:
                # Words that are missing count against a wording, or one that has another inside would always win.
                found.append((text, len(wording) - 2 * matched, n, int(first) + begin, int(first) + end, matched))
        taken: list[tuple[int, int]] = []
        found.sort()
        for i, (text, score, n, begin, end, matched) in enumerate(found):
            if any(begin <= b and a <= end for a, b in taken):
                continue  # part of a longer wording, or the same place again
            taken.append((begin, end))
            rivals = takewhile(lambda x: x[:2] == (text, score), found[i + 1 :])
            if any(begin <= x[4] and x[3] <= end and _family(index.names[x[2]]) != _family(index.names[n]) for x in rivals):
                continue  # what is left of the wording fits different licences: the name itself is missing
            raw = some[text].encode("utf-8", "replace")
            start, last = int(byte[begin]), int(byte[end])
            while last < len(raw) and LETTERS_ONLY[raw[last]] != 32:
                last += 1
            share = matched / len(index.words[n])
            out.append((offset + text, index.names[n], share, len(raw[:start].decode()), len(raw[:last].decode())))
    return out


def scan_licences(docs: DataFrame, texts: list[tuple[str, str]] = LICENCE_TEXTS, coverage: float = COVERAGE) -> DataFrame:
    """One row per document: doc_id, licences: array of (licence, coverage, start, end) in the order of their places.

    ``coverage`` is the share of a wording's words that must be there in order.
    Case and signs do not matter. Of overlapping wordings the one counts that has
    the most words there, less those that it misses. Where a changed line fits
    different licences equally well, it names none. A null or empty text has none.
    """
    held = docs.sparkSession.sparkContext.broadcast(LicenceIndex.build(texts, coverage))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found: list[list[dict]] = [[] for _ in range(len(rows))]
            for text, name, share, start, end in find_licences(rows["text"].tolist(), held.value, coverage):
                found[text].append({"licence": name, "coverage": share, "start": start, "end": end})
            for own in found:
                own.sort(key=lambda x: x["start"])
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "licences": found})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(scan, "doc_id long, licences array<struct<licence:string,coverage:double,start:int,end:int>>")


def document_licences(spark, folder: str) -> DataFrame:
    """The licence wordings in every document of ``<folder>/documents.parquet``."""
    return scan_licences(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
