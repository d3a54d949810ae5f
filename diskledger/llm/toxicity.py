"""Toxic passages and documents, by a linear-chain conditional random field.

The field labels every word of a text as toxic or not, from the word, its
beginnings and its neighbours' labels. Only whole documents carry labels, so
the words to learn from are labelled first: the words and word beginnings that
account for the toxic documents, each of them rare in the others. Forward and
backward passes over the whole text give each word's probability; together they
give the document's score, and runs of likely words the offending offsets.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskledger.llm.words import slices

_WORD = re.compile(r"[^\W\d_]+")
_SIZE = 1 << 18
_BEGINNINGS = (3, 4, 5, 6, 7)

RESULT = "score double, spans array<struct<start:int,end:int,probability:double>>"


def _features(word: str) -> list[int]:
    """Places of a word's features in the weights; case does not matter."""
    word = word.lower()
    parts = [word, *(word[:n] + "-" for n in _BEGINNINGS)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % _SIZE for p in parts]


class _Lookup(dict):
    """What ``make`` gives for a word, kept for the words met so far."""

    def __init__(self, make: Callable[[str], object], most: int = 500_000) -> None:
        self.make, self.most = make, most

    def __missing__(self, word: str) -> object:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.make(word)
        return value


def _chain(push: np.ndarray, links: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of "toxic" at every word of many texts laid end to end.

    ``links[i, j]`` weighs label j after label i; ``first`` marks the first word
    of each text. A step depends on its neighbour only weakly, so all steps are
    taken at once and repeated just where the neighbour has still moved.
    """
    last = np.roll(first, -1)

    def settle(step: Callable[[np.ndarray], np.ndarray], start: np.ndarray, ends: np.ndarray, way: int) -> np.ndarray:
        odds = start.copy()
        at = np.flatnonzero(~ends)
        while len(at):
            new = step(odds, at)
            moved = np.abs(new - odds[at]) > 1e-9
            odds[at] = new
            at = at[moved] + way
            at = at[(at >= 0) & (at < len(odds))]
            at = at[~ends[at]]
        return odds

    def forward(odds: np.ndarray, at: np.ndarray) -> np.ndarray:
        before = odds[at - 1]
        return push[at] + _soft_max(links[0, 1], before + links[1, 1]) - _soft_max(links[0, 0], before + links[1, 0])

    def backward(odds: np.ndarray, at: np.ndarray) -> np.ndarray:
        after = odds[at + 1] + push[at + 1]
        return _soft_max(links[1, 0], after + links[1, 1]) - _soft_max(links[0, 0], after + links[0, 1])

    return settle(forward, push, first, 1), settle(backward, np.zeros(len(push)), last, -1)


def _soft_max(a: np.ndarray | float, b: np.ndarray) -> np.ndarray:
    """log(exp(a) + exp(b))"""
    return np.maximum(a, b) + np.log1p(np.exp(-np.abs(a - b)))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _starts(counts: list[int]) -> np.ndarray:
    """Marks the first word of each text that has words."""
    first = np.zeros(sum(counts), bool)
    at = np.cumsum([0, *counts[:-1]])
    first[at[np.array(counts) > 0]] = True
    return first


def _levels(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.log(np.maximum(toxic_words, 0) + 1e-2), np.log(words + 1.0), np.ones(len(words))], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the word features, of neighbouring labels, and of the document score."""

    weights: np.ndarray
    links: np.ndarray
    curve: np.ndarray

    def _word_chances(self, counts: list[int], push: np.ndarray) -> np.ndarray:
        forward, backward = _chain(push, self.links, _starts(counts))
        return _chance(forward + backward)

    def score(self, toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Score of documents by the number of toxic words expected in each, and of all words."""
        return _chance(_levels(toxic_words, words) @ self.curve)

    def tag(self, texts: list[str], push_of: _Lookup) -> tuple[np.ndarray, list[list[dict]]]:
        words = [_WORD.findall(t) for t in texts]
        counts = [len(w) for w in words]
        push = np.fromiter(map(push_of.__getitem__, chain.from_iterable(words)), float, sum(counts))
        chances = self._word_chances(counts, push)
        ends = np.cumsum([0, *counts])
        expected = np.diff(np.concatenate(([0.0], np.cumsum(chances)))[ends])
        spans: list[list[dict]] = [[] for _ in texts]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(chances >= 0.5), side="right") - 1):
            spans[i] = _spans(texts[i], chances[ends[i] : ends[i + 1]])
        return self.score(expected, np.array(counts)), spans

    def push(self) -> _Lookup:
        weights = self.weights.tolist()
        return _Lookup(lambda word: sum(weights[i] for i in _features(word)))


def _spans(text: str, chances: np.ndarray) -> list[dict]:
    """Runs of neighbouring words that are more likely toxic than not, in code points."""
    found: list[dict] = []
    previous = -2
    for i, (m, p) in enumerate(zip(_WORD.finditer(text), chances)):
        if p >= 0.5 and i == previous + 1:
            found[-1] |= {"end": m.end(), "probability": max(found[-1]["probability"], float(p))}
        elif p >= 0.5:
            found.append({"start": m.start(), "end": m.end(), "probability": float(p)})
        previous = i if p >= 0.5 else previous
    return found


def _telling_features(docs: list[np.ndarray], toxic: np.ndarray, least: int, ratio: float = 20) -> np.ndarray:
    """Features that together account for the toxic documents, each ``ratio`` times as frequent there."""
    here, clean = np.zeros(_SIZE), np.zeros(_SIZE)
    for doc, bad in zip(docs, toxic):
        (here if bad else clean)[doc] += 1
    clean /= max(1, (~toxic).sum())

    def usable(here: np.ndarray) -> np.ndarray:
        return (here >= least) & (here / max(1, toxic.sum()) >= ratio * clean)

    # Counts only fall from here on, so that no other feature becomes usable.
    told = usable(here)
    left = [doc[told[doc]] for doc, bad in zip(docs, toxic) if bad]
    chosen = []
    while told.any():
        best = int(np.argmax(np.where(told, here, 0)))
        chosen.append(best)
        left = [doc for doc in left if best not in doc]
        here = np.bincount(np.concatenate([np.zeros(0, int), *left]), minlength=_SIZE)
        told = usable(here)
    return np.array(chosen, int)


def train_on(texts: list[str], toxic: np.ndarray, seed: int = 7, steps: int = 40, window: int = 120) -> ToxicityModel:
    """Fit a model to labelled texts that fit into memory. Without any, the model finds every text clean."""
    if not texts:
        return ToxicityModel(np.full(_SIZE, -1, np.float32), np.zeros((2, 2)), np.array([0.0, 0.0, -5.0]))
    # Every text is kept as the numbers of its words, each distinct word only once.
    numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers))
    words = [np.fromiter(map(numbers.__getitem__, _WORD.findall(t)), np.int32) for t in texts]
    vocabulary = list(numbers)
    numbers.clear()
    features = np.fromiter(chain.from_iterable(map(_features, vocabulary)), np.int32).reshape(-1, 1 + len(_BEGINNINGS))
    seen = [np.unique(features[np.unique(d)]) for d in words]
    told = np.zeros(_SIZE, bool)
    if toxic.any() and not toxic.all():
        told[_telling_features(seen, toxic, least=max(4, int(toxic.sum() * 0.006)))] = True
    del seen

    rng = np.random.default_rng(seed)
    parts, labels = [], []
    for doc, bad in zip(words, toxic):
        at = int(rng.integers(0, max(1, len(doc) - window + 1)))
        part = features[doc[at : at + window]]
        parts.append(part)
        labels.append(told[part].any(axis=1) & bad)
    x, y = np.concatenate(parts).astype(int), np.concatenate(labels).astype(float)
    first = _starts([len(p) for p in parts])
    inner = np.flatnonzero(~first)
    weights, links = np.zeros(_SIZE), np.zeros((2, 2))
    before, now = y[inner - 1], y[inner]
    seen_links = np.array([[((1 - before) * (1 - now)).sum(), ((1 - before) * now).sum()], [(before * (1 - now)).sum(), (before * now).sum()]])
    moments = [np.zeros(_SIZE), np.zeros(_SIZE), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, steps + 1 if len(x) else 1):
        push = weights[x].sum(axis=1)
        forward, backward = _chain(push, links, first)
        error = _chance(forward + backward) - y
        ahead = push[inner] + backward[inner]
        past = forward[inner - 1]
        four = np.stack([np.full(len(inner), links[0, 0]), links[0, 1] + ahead, links[1, 0] + past, links[1, 1] + past + ahead])
        four = np.exp(four - four.max(axis=0))
        expected = (four / four.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slopes = np.bincount(x.reshape(-1), np.repeat(error, x.shape[1]), _SIZE), expected - seen_links
        for value, slope, m, v in zip((weights, links), slopes, moments[::2], moments[1::2]):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    # The document score: a logistic curve over the expected number of toxic words.
    model = ToxicityModel(weights.astype(np.float32), links, np.zeros(3))
    counts = [len(d) for d in words]
    push = np.fromiter(map(model.push().make, vocabulary), float, len(vocabulary))
    # Texts don't affect each other, so a few at a time will do.
    some = [words[i : i + 100] for i in range(0, len(words), 100)]
    chances = np.concatenate([model._word_chances([len(d) for d in part], push[np.concatenate(part)]) for part in some])
    expected = np.diff(np.concatenate(([0.0], np.cumsum(chances)))[np.cumsum([0, *counts])])
    level, curve = _levels(expected, np.array(counts)), model.curve
    for _ in range(50):
        p = _chance(level @ curve)
        spread = p * (1 - p) + 1e-6
        change = np.linalg.solve((level * spread[:, None]).T @ level + 0.1 * np.eye(3), level.T @ (p - toxic) + 0.1 * curve)
        curve = curve - np.clip(change, -1, 1)
    return ToxicityModel(model.weights, links, curve)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fit a model to a sample of labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). At most ``per_class`` documents of
    each label are read, chosen by a hash of doc_id; this bounds the work on the
    driver, whatever the size of the corpus. The labels of neighbouring words are
    learned from 120 words in a row of each. Rows with a null are left out, and
    a document labelled both ways counts as toxic.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_class rows
    sample = docs.select("doc_id", "text").dropna().join(picked, "doc_id").select("text", "toxic").toPandas()
    sample = sample.sort_values(["text", "toxic"]).drop_duplicates("text", keep="last")
    return train_on(sample["text"].tolist(), sample["toxic"].to_numpy() == 1)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Struct of score (0 to 1) and spans (start, end, probability) of each text; a null text counts as empty."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = held.value
        push_of = own.push()
        for texts in batches:
            parts = [own.tag(some, push_of) for _, some in slices(texts.fillna("").tolist())]
            scores = np.concatenate([s for s, _ in parts]) if parts else np.zeros(0)
            yield pd.DataFrame({"score": scores, "spans": [x for _, spans in parts for x in spans]})

    return tagged(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted (1 if the score is at least a half), spans for every row of ``docs``."""
    return docs.select("doc_id", toxicity(model).alias("found")).select(
        "doc_id", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )


def without_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that a model fitted to ``labels`` finds clean, all columns as they are."""
    return docs.filter(toxicity(train_toxicity(docs, labels, **options))["score"] < 0.5)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the CRC-32 of its doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Score every document of ``<folder>/documents.parquet``, trained on labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = score_documents(docs, train_toxicity(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")
