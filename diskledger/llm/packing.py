"""Packing token sequences by the histogram of their lengths.

Documents longer than a sequence are cut into full sequences and a rest. The
rests are packed by length only: from the longest to the shortest, each length
goes to the packs that hold the least so far, all packs of the same content at
once. The result is a few patterns of lengths with counts, however many
documents there are. A document finds its place by its rank among the pieces of
its length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from diskledger.llm.ranks import ranked
from diskledger.sources.catalog import materialize

SEQUENCE = 4096
END_OF_DOCUMENT = 2

# What a tokenizer does before its model, if ids can be put together from those of words:
# lower case, and runs of letters, single digits and runs of signs for themselves.
_NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTERS = [
    {"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]


def works_by_words(tokenizer: Tokenizer) -> bool:
    """Whether the ids of a text are those of its words, lower-cased and split as above."""
    own = json.loads(tokenizer.to_str())
    normalizer, splitter = own["normalizer"] or {}, own["pre_tokenizer"] or {}
    return (
        normalizer.get("normalizers") == _NORMALIZER
        and splitter.get("pretokenizers") == _SPLITTERS
        and own["model"]["type"] == "BPE"
        and all(token["special"] for token in own["added_tokens"])
    )


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words met before.

    A tokenizer that :func:`works_by_words` treats every stretch between spaces, and
    every run of letters or of signs in it, by itself, so ids can be put together from
    those of the parts. Texts that its normalisation could change across parts (not in NFC,
    or with letters whose lower case depends on their place) go to it whole, and so do
    all texts of other tokenizers. Names of special tokens in a text are ordinary text.
    """

    _PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    _WHOLE = re.compile("[İΣ]|[^\\W\\d_a-zA-ZÀ-ɏͰ-ӿ]|[^\\x00-\\x7f\\w‐-‧]|[\\x1c-\\x1fª²³µ¹º]")

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.encode_special_tokens = True
        self.by_words = works_by_words(self.tokenizer)
        self.most = most
        self.parts: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _stretch(self, text: str) -> bytes:
        if self._WHOLE.search(text):
            return self._encode(text)
        found = []
        for part in self._PART.findall(text):
            ids = self.parts.get(part)
            if ids is None:
                [(letters, _)] = self.bytes.pre_tokenize_str(part)
                ids = np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()
                self.parts[part] = ids
            found.append(ids)
        return b"".join(found)

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if not self.by_words or not unicodedata.is_normalized("NFC", text):
            return self._encode(text)
        if max(len(self.parts), len(self.stretches)) > self.most:
            self.parts.clear()
            self.stretches.clear()
        known, out = self.stretches, []
        for stretch in text.lower().split(" "):
            ids = known.get(stretch)
            if ids is None:
                ids = known[stretch] = self._stretch(stretch)
            out.append(ids)
        return b"".join(out)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that its words outlast a task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE) -> DataFrame:
    """doc_id, doc_tokens, start, length, ids_crc32 of every document's pieces of at most ``longest`` tokens.

    Each document ends with the id 2; an empty or null text has only that.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _tokenizer(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for docs in batches:
            rows = []
            for doc_id, text in zip(docs["doc_id"].array, docs["text"]):
                ids = memoryview(words.ids(text) + end)
                total = len(ids) // 4
                for start in range(0, total, longest):
                    piece = ids[4 * start : 4 * (start + longest)]
                    rows.append((doc_id, total, start, len(piece) // 4, zlib.crc32(piece)))
            out = pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, "doc_id long, doc_tokens long, start long, length long, ids_crc32 long")


def shortest_pack_first(histogram: dict[int, int], longest: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (count, lengths) that hold every length of ``histogram`` as often as it says.

    Lengths are placed from the longest down; each goes to packs with the most
    room, which are packs of one content at a time.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by room left
    rooms: list[int] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]
                count, content = open_packs[room].pop()
            else:
                room, count, content = longest, left, ()
            used = min(count, left)
            if used < count:
                open_packs[room].append((count - used, content))
            elif content and not open_packs[room]:
                rooms.pop()
            left -= used
            if not open_packs[room - length]:
                insort(rooms, room - length)
            open_packs[room - length].append((used, (*content, length)))
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, offset): the ranks from there on fill successive sequences."""
    places, taken, sequence = defaultdict(list), defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            places[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE) -> DataFrame:
    """Where every token of every document goes.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids_crc32, doc_tokens, sequence_id, offset (in the sequence). The histogram
    has ``longest`` entries at most, so packing it needs no more for more documents.
    """
    pieces = materialize(token_pieces(docs, tokenizer, longest), "pack_pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(shortest_pack_first(histogram, longest)))
    lengths = sorted(histogram)
    before = dict(zip(lengths, np.cumsum([0, *(histogram[n] for n in lengths)]).tolist()))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
            rank = rows["rank"].to_numpy()
            for length, at in rows.groupby("length").indices.items():
                slots = places.value[length]
                own = rank[at] - before[length]
                slot = slots[np.searchsorted(slots[:, 0], own, side="right") - 1]
                sequence[at], offset[at] = slot[:, 1] + own - slot[:, 0], slot[:, 2]
            yield rows.drop(columns="rank").assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    order = ["length", F.xxhash64("doc_id", "start", "ids_crc32"), "doc_id", "start"]
    return ranked(pieces, order).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


def document_packing(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of ``<folder>/documents.parquet``.

    ``tokenizer`` is a file that every executor can read; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), tokenizer)
