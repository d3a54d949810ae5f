"""Examples that teach a model to fill in the middle of a text.

A text is cut into prefix, middle and suffix after whole units: a run of ASCII
letters, or any other single character. To find where a unit ends, the text is
split into chunks at places that its own characters decide (a rolling hash of the
last 16 begins with zeros), so passages that many texts share become equal chunks. For
each chunk a summary is kept: how many units it has, and whether it begins and ends
with a letter. An equal chunk takes its summary from there. Summaries add up to the
text's number of units, and say in which chunk a cut lies; only that chunk is read
to place it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
WINDOW = 16
CHUNK_BITS = 9  # a chunk has 512 characters on average
PIECE = 1 << 20  # characters hashed at a time
REMEMBERED = 1 << 24  # characters of chunks whose summaries a task keeps at a time


def _hits(text: str) -> np.ndarray:
    """How many characters of ``text`` come before each place where the last 16 have a hash that begins with zeros."""
    hashed = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(hashed) < WINDOW:
        return np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        hashed = (hashed + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        factor, reached = np.uint64(0xD6E8FEB86659FD93), 1
        while reached < WINDOW:
            hashed = hashed[reached:] + hashed[:-reached] * factor
            factor, reached = factor * factor, 2 * reached
    return np.flatnonzero(hashed >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW


def chunk_ends(text: str) -> np.ndarray:
    """Where the chunks of ``text`` end: at the hits of the rolling hash, and at the end.

    A hit within 64 characters of the one before is passed over, so that a text
    that repeats itself closely stays whole.
    """
    pieces = [first + _hits(text[first : first + PIECE + WINDOW - 1]) for first in range(0, len(text), PIECE)]
    hits = np.concatenate([*pieces, np.zeros(0, np.int64)])
    far = hits[np.diff(hits, prepend=-64) >= 64]
    return np.append(far[far < len(text)], [len(text)] if text else []).astype(np.int64)


def summary(chunk: str) -> tuple[int, bool, bool]:
    """(units, begins with a letter, ends with a letter)"""
    begins, ends = (c.isascii() and c.isalpha() for c in (chunk[0], chunk[-1]))
    return len(UNIT.findall(chunk)), begins, ends


class Units:
    """Counts and finds the units of texts, remembering the chunks it has seen."""

    def __init__(self) -> None:
        self.seen: dict[str, tuple[int, bool, bool]] = {}
        self.held = 0

    def _summary(self, chunk: str) -> tuple[int, bool, bool]:
        known = self.seen.get(chunk)  # equal by content, not by hash alone
        if known is None:
            if self.held > REMEMBERED:
                self.seen.clear()
                self.held = 0
            known = self.seen[chunk] = summary(chunk)
            self.held += len(chunk)
        return known

    def read(self, text: str, ends: np.ndarray) -> None:
        """Take up ``text``, whose chunks end at ``ends``."""
        self.text, self.chunks = text, list(zip([0, *ends[:-1].tolist()], ends.tolist()))
        self.upto: list[int] = []  # units that begin in this chunk or an earlier one
        self.goes_on: list[bool] = []  # whether the chunk begins inside a unit
        total, letter = 0, False
        for first, after in self.chunks:
            units, begins, closes = self._summary(text[first:after])
            self.goes_on.append(letter and begins)
            total += units - self.goes_on[-1]
            self.upto.append(total)
            letter = closes
        self.total = total

    def end_of(self, units: int) -> int:
        """The number of characters in the first ``units`` units."""
        if units >= self.total:
            return len(self.text)
        i = int(np.searchsorted(self.upto, units, side="right"))
        inside = units - (self.upto[i - 1] if i else 0) + self.goes_on[i]
        first, after = self.chunks[i]
        return next(islice(UNIT.finditer(self.text, first, after), inside, None)).start()


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars, middle_chars, output.

    Both cuts and the form follow from ``seed`` and doc_id alone. ``psm`` puts the
    prefix before the suffix and ``spm`` after it; the middle comes last in both.
    ``plain`` leaves the text as it is, which holds for ``plain_percent`` of all
    documents, for empty texts and for those that contain a mark; they have no
    prefix_chars and middle_chars. A null text counts as empty, a null doc_id as an
    empty one, and repeated rows give equal rows.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def arrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = Units()
        for rows in batches:
            out = []
            for text, *draw in rows[["text", "draw0", "draw1", "draw2", "draw3"]].itertuples(index=False):
                units.read(text, chunk_ends(text))
                n = units.total
                if not text or draw[2] % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
                    out.append((n, "plain", None, None, text))
                    continue
                a, b = (units.end_of(k) for k in sorted(d % (n + 1) for d in draw[:2]))
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if draw[3] % 100 < suffix_first_percent:
                    out.append((n, "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle))
                else:
                    out.append((n, "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle))
            made = pd.DataFrame(out, columns=["n", "form", "prefix_chars", "middle_chars", "output"], index=rows.index)
            made[["prefix_chars", "middle_chars"]] = made[["prefix_chars", "middle_chars"]].astype("Int64")
            yield pd.concat([rows["doc_id"], made], axis=1)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws).mapInPandas(
        arrange, f"doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which an example was made."""
    parts = F.split(output, "|".join(MARKS))
    prefix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))


def document_middles(spark, folder: str) -> DataFrame:
    """Examples made of ``<folder>/documents.parquet``, with digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    )
