"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

1. Every word becomes a vector that counts its letters. One replaced letter
   lowers one count by one and raises another; one inserted or deleted letter
   changes a single count. So near words lie at most two steps apart.
2. K-d trees cut the words of each length into boxes of such vectors. A large
   length is first cut into cells, whose planes come from a sample of its words
   and only decide how evenly the cells are filled. A word is sent to its own cell
   and to every cell, of its length and of the two next to it, whose box it can
   reach with one edit.
3. In each cell a finer tree finds for every visiting word the leaves within
   reach. The letters of the words there are compared in order, which settles
   what is near.
4. A word's form is its commonest near word, if that is common enough. Following
   forms leads to its root; each pass doubles the number of steps taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskledger.sources.catalog import materialize

LETTERS = 64  # code points that agree modulo this share a count, which keeps near words near
CELL_WORDS = 20_000
SAMPLED_PER_CELL = 100
LEAF_WORDS = 32
VISITORS = 16_384
COMPARED = 1 << 22


class Split(NamedTuple):
    """Words with at most ``most`` of ``letter`` are in ``low``, the others in ``high``; a number names a leaf."""

    letter: int
    most: int
    low: Split | int
    high: Split | int


def spelled(words: pd.Series) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return codes if codes.size and codes.max() > 255 else codes.astype(np.uint8)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    row = np.arange(len(codes))[:, None] * LETTERS
    return np.bincount((row + codes % LETTERS).ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def _most_even(vectors: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that cut the vectors most evenly; None if all are equal."""
    middle = np.sort(vectors, axis=0)[len(vectors) // 2]
    share = np.concatenate([(vectors < middle).mean(0), (vectors <= middle).mean(0)])
    best = int(np.abs(share - 0.5).argmin())
    if share[best] in (0, 1):
        return None
    letter = best % LETTERS
    return letter, int(middle[letter]) - (best < LETTERS)


def grow(vectors: np.ndarray, held: int, leaves: Iterator[int] | None = None) -> Split | int:
    """A tree whose leaves hold at most ``held`` of the vectors, or equal ones."""
    leaves = leaves or count()
    cut = None
    if len(vectors) > held:
        cut = _most_even(vectors[:: 1 + len(vectors) // 1024]) or _most_even(vectors)
    if not cut:
        return next(leaves)
    low = vectors[:, cut[0]] <= cut[1]
    return Split(*cut, grow(vectors[low], held, leaves), grow(vectors[~low], held, leaves))


def reach(tree: Split | int, vectors: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows) for the vectors that are near the leaf's box.

    A vector is near if it has at most ``more`` letters too many and ``fewer``
    too few for some vector inside the box.
    """
    none = np.zeros(len(vectors), np.int32)
    waiting = [(tree, np.arange(len(vectors)), none, none, {})]
    while waiting:
        node, rows, over, under, box = waiting.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        found = vectors[rows, node.letter]
        low, high = box.get(node.letter, (0, np.iinfo(np.int32).max))
        above = over + np.maximum(found - node.most, 0) - np.maximum(found - high, 0)
        below = under + np.maximum(node.most + 1 - found, 0) - np.maximum(low - found, 0)
        a, b = above <= more, below <= fewer
        waiting.append((node.low, rows[a], above[a], under[a], box | {node.letter: (low, node.most)}))
        waiting.append((node.high, rows[b], over[b], below[b], box | {node.letter: (node.most + 1, high)}))


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the words ``left`` differ by exactly one edit from which of ``right``; lengths differ by one at most."""
    if left.shape[1] > right.shape[1]:
        return one_edit(right, left).T
    a, b = left[:, None], right[None]
    if left.shape[1] == right.shape[1]:
        return (a != b).sum(2) == 1
    ahead = np.logical_and.accumulate(a == b[:, :, :-1], axis=2).sum(2)
    behind = np.logical_and.accumulate((a == b[:, :, 1:])[:, :, ::-1], axis=2).sum(2)
    return ahead + behind >= left.shape[1]


def _allowed(length: int, other: int) -> tuple[int, int]:
    """How many letters a word of ``length`` may have too many and too few for a near word of length ``other``."""
    return int(length >= other), int(length <= other)


def _near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word that visits a cell, how many of the cell's words are near, and the commonest."""
    own = rows[rows["own"]].sort_values(["n", "word"], ascending=[False, True])
    if own.empty:
        return pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})
    held, n = own["word"].to_numpy(), own["n"].to_numpy()
    codes = spelled(own["word"])
    vectors = letter_counts(codes)
    tree = grow(vectors, LEAF_WORDS)
    members = dict(reach(tree, vectors, 0, 0))
    out = []
    for length, visitors in rows.groupby(rows["word"].str.len()):
        for first in range(0, len(visitors), VISITORS):
            some = visitors["word"].iloc[first : first + VISITORS]
            letters = spelled(some)
            found, best = np.zeros(len(some), np.int64), np.full(len(some), len(own))
            for leaf, at in reach(tree, letter_counts(letters), *_allowed(length, codes.shape[1])):
                there = np.sort(members.get(leaf, at[:0]))
                step = max(1, COMPARED // max(1, len(there) * length))
                for i in range(0, len(at) if len(there) else 0, step):
                    part = at[i : i + step]
                    near = one_edit(letters[part], codes[there])
                    found[part] += near.sum(1)
                    # The cell's words stand in order, so the first near one is the commonest.
                    best[part] = np.where(near.any(1), np.minimum(best[part], there[near.argmax(1)]), best[part])
            hit = np.flatnonzero(found)
            out.append(pd.DataFrame({"word": some.to_numpy()[hit], "n_near": found[hit], "near": held[best[hit]], "near_n": n[best[hit]]}))
    return pd.concat(out)


def _cells(counted: DataFrame, cell_words: int) -> dict[int, Split | int]:
    """The tree that cuts the words of each length into cells.

    Only lengths with more than ``cell_words`` words are cut. For these one word in
    ``cell_words / SAMPLED_PER_CELL`` is read, chosen by hash.
    """
    length = F.length("word")
    held = {r["length"]: r["words"] for r in counted.groupBy(length.alias("length")).agg(F.count("*").alias("words")).collect()}
    trees: dict[int, Split | int] = dict.fromkeys(held, 0)
    large = [n for n, words in held.items() if words > cell_words]
    if large:
        one_in = max(1, cell_words // SAMPLED_PER_CELL)
        sample = counted.filter(length.isin(large) & (F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0)).select("word").toPandas()["word"]
        for n, words in sample.groupby(sample.str.len()):
            trees[n] = grow(letter_counts(spelled(words)), max(1, cell_words // one_in))
    return trees


def _dealer(trees: dict[int, Split | int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sent = []
            for length, index in rows.groupby(rows["word"].str.len()).indices.items():
                vectors = letter_counts(spelled(rows["word"].iloc[index]))
                home = np.zeros(len(index), np.int64)
                for leaf, at in reach(trees[length], vectors, 0, 0):
                    home[at] = leaf
                for other in {length - 1, length, length + 1} & trees.keys():
                    for leaf, at in reach(trees[other], vectors, *_allowed(length, other)):
                        own = (home[at] == leaf) & (length == other)
                        sent.append((index[at], np.full(len(at), other), np.full(len(at), leaf), own))
            if sent:
                index, other, leaf, own = (np.concatenate(x) for x in zip(*sent))
                yield rows.iloc[index].assign(length=other, leaf=leaf, own=own)

    return deal


def near_words(counted: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """word, n_near, near (its commonest near word; the smallest of equally common ones), near_n for words that have one.

    ``counted`` has word (all different) and n.
    """
    dealt = counted.select("word", "n").mapInPandas(_dealer(_cells(counted, cell_words)), "word string, n long, length int, leaf int, own boolean")
    found = dealt.groupBy("length", "leaf").applyInPandas(_near_in_cell, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word, root for every word that has a form.

    Each form is at least twice as common as its word, so the largest count
    bounds the number of steps.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root"), "form_n"), "spelling_roots")
    steps = int(reached.agg(F.max("form_n")).first()[0] or 1).bit_length()
    reached = reached.drop("form_n")
    for _ in range(steps.bit_length()):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = materialize(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling_roots")
    return reached


def words_of(text: str | Column) -> Column:
    """The runs of Latin letters in a text, with A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def spelling_variants(
    words: DataFrame, shortest: int = 5, fewest: int = 3, times_commoner: int = 2, cell_words: int = CELL_WORDS
) -> DataFrame:
    """One row per different word: word, form, root, n, n_near, form_n.

    ``words`` has a column word with a row for each occurrence. Words of fewer
    than ``shortest`` code points or ``fewest`` occurrences, and nulls, are left
    out. ``form`` is the commonest near word (of equally common ones the smallest)
    if it occurs at least ``times_commoner`` (2 or more) times as often as the word,
    else null; ``root`` is where following forms ends. Without words there are no rows.
    """
    counted = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)
    counted = materialize(counted, "spelling_words")
    common = F.col("near_n") >= times_commoner * F.col("n")
    found = materialize(
        counted.join(near_words(counted, cell_words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")
        ),
        "spelling_forms",
    )
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
