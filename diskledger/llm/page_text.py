"""The main text of web pages, by a recurrent network that labels their blocks.

A page is read as a sequence of blocks: stretches of text between block-level
tags. A block is described by the tags, classes and ids that enclose it and by
its words, both hashed into short vectors. A bidirectional LSTM reads the whole
sequence, so every block is judged with the page before and after it in view.

The network is trained on page layouts put together from common element names,
filled with texts of a sample of the pages at hand. So it knows where texts of
this kind stand in a page, not what they say.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskledger.llm.words import slices

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
    # Formulas stand inside sentences.
    + "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom".split()
    + "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_TEXT = frozenset("head script style template noscript svg iframe object canvas".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

# Where a page's main text stands, and what stands around it: (tag, class or id).
TEXT_PLACES = [
    ("article", ""), ("article", "post"), ("article", "entry"), ("article", "story"), ("main", ""), ("main", "content"),
    ("div", "content"), ("div", "article-body"), ("div", "post-content"), ("div", "entry-content"), ("div", "main-text"),
    ("section", "story-body"), ("section", "article"), ("div", "post-body"), ("div", "page-content"),
]
OTHER_PLACES = [
    ("nav", ""), ("nav", "menu"), ("ul", "menu"), ("div", "navigation"), ("div", "breadcrumbs"), ("div", "toolbar"),
    ("header", ""), ("header", "site-header"), ("div", "header"), ("div", "masthead"), ("div", "topbar"),
    ("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright"), ("div", "legal"),
    ("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "widget"), ("div", "related"), ("section", "recommended"),
    ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("div", "sponsored"), ("div", "promo"), ("div", "banner"),
    ("div", "cookie-notice"), ("div", "consent"), ("div", "notice"), ("div", "alert"), ("div", "popup"), ("div", "modal"), ("div", "cookie-banner"),
    ("form", ""), ("form", "search"), ("form", "newsletter"), ("form", "login"), ("div", "subscribe"), ("div", "signup"),
    ("div", "comments"), ("section", "comments"), ("div", "comment"), ("ol", "comment-list"), ("div", "replies"), ("div", "discussion"),
    ("div", "share"), ("div", "social"), ("div", "tags"), ("div", "pagination"),
]

_SPACES = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")
_PATH, _WORDS, _FACTS = 128, 24, 4
INPUTS = _PATH + _WORDS + _FACTS


class _Blocks(HTMLParser):
    """Collects (path, text, characters in links) of a page; the path holds names of the enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.silent = self.linked = 0
        self.in_link = self.in_note = False
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []

    def finish_block(self) -> None:
        if self.text:
            text = _SPACES.sub(" ", "".join(self.text)).strip()
            if text:
                self.blocks.append((self.open[-1][1] if self.open else (), text, self.linked))
            self.text, self.linked = [], 0

    def leave_head(self) -> None:
        """The tags that end a page's head and begin its body may be left out."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()
            self.silent -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in INLINE:
            # A formula's annotation says the same again in another notation, and is not shown.
            self.in_note = tag in ("annotation", "annotation-xml") or self.in_note
            self.in_link = tag == "a" or self.in_link
            if tag == "br":
                self.text.append(" ")
            return
        self.finish_block()
        self.in_note = False
        if tag in EMPTY:
            return
        if tag == "body":
            self.silent = 0
            self.open = [x for x in self.open if x[0] not in NO_TEXT]
        if tag in ("p", "li", "dt", "dd", "option", "td", "th", "tr") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        self.silent += tag in NO_TEXT
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        before = self.open[-1][1] if self.open else ()
        self.open.append((tag, (*before, *_element(tag, names))))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            self.in_note = self.in_note and tag not in ("annotation", "annotation-xml", "semantics", "math")
            return
        self.finish_block()
        self.in_note = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.silent -= sum(t in NO_TEXT for t, _ in self.open[i:])
                del self.open[i:]
                self.in_link = False
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.silent and not self.in_note:
            self.text.append(data)
            self.linked += len(data) * self.in_link


def _element(tag: str, names: str) -> tuple[str, ...]:
    return (tag, *("." + n for n in _NAME.findall(names)))


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters in links) of every block of a page, in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    return parser.blocks


@lru_cache(65_536)
def _place(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


@lru_cache(4096)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(_PATH, np.float32)
    for name in path:
        out[_place(name, _PATH)] = 1
    if path:
        out[_place("last " + next(n for n in reversed(path) if n[0] != "."), _PATH)] = 1
    return out


def block_vectors(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        row[:_PATH] = _path_vector(path)
        words = text.split(" ")
        for word in words:
            row[_PATH + _place(word.lower(), _WORDS)] += 1 / len(words)
        row[-4:] = np.log1p(len(text)) / 8, min(1.0, linked / len(text)), text[-1] in ".!?:;\"”»", len(path) / 16
    return out


def _gate(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, weights: np.ndarray, start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, list, tuple]:
    """States of an LSTM over x (pages, blocks, inputs), what learning needs of them, and the state it ends in.

    ``weights`` stacks input, state and bias rows; ``start`` is the state it begins in.
    """
    pages, steps, inputs = x.shape
    size = weights.shape[1] // 4
    given = x.reshape(-1, inputs) @ weights[:inputs] + weights[-1]
    given = given.reshape(pages, steps, 4 * size)
    state, cell = start or [np.zeros((pages, size), np.float32)] * 2
    states, kept = np.empty((pages, steps, size), np.float32), []
    for t in range(steps):
        z = given[:, t] + state @ weights[inputs:-1]
        gates, new = _gate(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        let, keep, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        past, before = cell, state
        cell = keep * past + let * new
        shown = np.tanh(cell)
        state = show * shown
        states[:, t] = state
        kept.append((let, keep, show, new, past, shown, before))
    return states, kept, (state, cell)


def _states(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The states alone, found some blocks at a time."""
    out, reached = [], None
    for first in range(0, x.shape[1], 512):
        states, _, reached = _lstm(x[:, first : first + 512], weights, reached)
        out.append(states)
    return np.concatenate(out, axis=1)


def _lstm_slopes(x: np.ndarray, weights: np.ndarray, kept: list, slopes: np.ndarray) -> np.ndarray:
    """Slopes of the weights, given those of the states."""
    pages, steps, inputs = x.shape
    size = weights.shape[1] // 4
    out = np.zeros_like(weights)
    state = cell = np.zeros((pages, size), np.float32)
    for t in range(steps - 1, -1, -1):
        let, keep, show, new, past, shown, before = kept[t]
        state = state + slopes[:, t]
        cell = cell + state * show * (1 - shown**2)
        z = np.concatenate(
            [cell * new * let * (1 - let), cell * past * keep * (1 - keep), state * shown * show * (1 - show), cell * let * (1 - new**2)], axis=1
        )
        out[:inputs] += x[:, t].T @ z
        out[inputs:-1] += before.T @ z
        out[-1] += z.sum(axis=0)
        state, cell = z @ weights[inputs:-1].T, cell * keep
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, which blocks are real, and where each block stands when read backwards."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), INPUTS), np.float32)
    for row, page in zip(x, pages):
        row[: len(page)] = page
    step = np.arange(x.shape[1])
    real = step < lengths[:, None]
    return x, real, np.where(real, lengths[:, None] - 1 - step, step)


@dataclass
class BlockLabeller:
    """Weights of the forward and backward LSTM and of the final layer."""

    ahead: np.ndarray
    back: np.ndarray
    last: np.ndarray

    @staticmethod
    def fresh(rng: np.random.Generator, size: int = 16) -> BlockLabeller:
        make = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return BlockLabeller(make(INPUTS + size + 1, 4 * size), make(INPUTS + size + 1, 4 * size), make(2 * size + 1))

    def _run(self, x: np.ndarray, turned: np.ndarray) -> tuple:
        ahead, kept, _ = _lstm(x, self.ahead)
        reverse = np.take_along_axis(x, turned[:, :, None], 1)
        back, kept_back, _ = _lstm(reverse, self.back)
        both = np.concatenate([ahead, np.take_along_axis(back, turned[:, :, None], 1)], axis=2)
        return self._chances(both), both, kept, reverse, kept_back

    def _chances(self, both: np.ndarray) -> np.ndarray:
        return _gate(both @ self.last[:-1] + self.last[-1])

    def label(self, pages: list[np.ndarray], together: int = 16_384) -> list[np.ndarray]:
        """For every block of every page, the chance that it belongs to the main text.

        Pages of about equal length are read side by side, as many as have
        ``together`` blocks with their padding; a longer page is read alone.
        """
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        begin = 0
        while begin < len(order):
            end = begin + 1
            while end < len(order) and (end + 1 - begin) * len(pages[order[end]]) <= together:
                end += 1
            x, _, turned = _padded([pages[i] for i in order[begin:end]])
            back = _states(np.take_along_axis(x, turned[:, :, None], 1), self.back)
            both = np.concatenate([_states(x, self.ahead), np.take_along_axis(back, turned[:, :, None], 1)], axis=2)
            for i, chances in zip(order[begin:end], self._chances(both)):
                out[i] = chances[: len(pages[i])]
            begin = end
        return out

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], rng: np.random.Generator, rounds: int = 8) -> None:
        weights = (self.ahead, self.back, self.last)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        size, step = self.ahead.shape[1] // 4, 0
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for begin in range(0, len(order), 32):
                some = order[begin : begin + 32]
                x, real, turned = _padded([pages[i] for i in some])
                wanted = np.zeros(real.shape, np.float32)
                for row, i in zip(wanted, some):
                    row[: len(labels[i])] = labels[i]
                chance, both, kept, reverse, kept_back = self._run(x, turned)
                error = np.where(real, chance - wanted, 0).astype(np.float32) / real.sum()
                states = error[:, :, None] * self.last[:-1]
                slopes = (
                    _lstm_slopes(x, self.ahead, kept, states[:, :, :size]),
                    _lstm_slopes(reverse, self.back, kept_back, np.take_along_axis(states[:, :, size:], turned[:, :, None], 1)),
                    np.append(np.einsum("pb,pbs->s", error, both), error.sum()).astype(np.float32),
                )
                step += 1
                for w, g, (m, v) in zip(weights, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def made_up_page(texts: list[str], rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """Blocks of an invented page layout filled with ``texts``, and which of them are its main text."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    path = ("html", "body")
    for _ in range(int(rng.integers(3))):
        path += _element("div", pick(["", "wrapper", "container", "page", "site", "row", "layout", "inner"]))
    blocks, labels = [], []

    def add(where: tuple[str, ...], inner: list[str], count: int, label: int, links: float) -> None:
        for _ in range(count):
            text = pick(texts)
            if rng.random() < (0.3 if label else 0.5):
                text = " ".join(text.split(" ")[: int(rng.integers(1, 9))])
            blocks.append(((*where, *pick(inner).split()), text, len(text) if rng.random() < links else 0))
            labels.append(label)

    def around(outer: tuple[str, ...]) -> None:
        where = (*outer, *_element(*pick(OTHER_PLACES)))
        if rng.random() < 0.25:
            where += _element(*pick([("div", ""), ("ul", ""), ("div", "inner"), ("article", "comment"), ("section", ""), ("div", "content")]))
        add(where, pick([["li"], ["ul li"], ["p"], ["div"], ["h3", "p"], ["h3", "ul li"], ["h2", "li"], ["label", "button"]]), int(rng.integers(1, 8)), 0, 0.4)

    for _ in range(int(rng.integers(0, 4))):
        around(path)
    inside = (*path, *_element(*pick(TEXT_PLACES)))
    if rng.random() < 0.3:
        inside += _element(*pick([*TEXT_PLACES, ("div", ""), ("section", "")]))
    add((*inside, "header") if rng.random() < 0.2 else inside, ["h1"], int(rng.random() < 0.8), 1, 0)
    for _ in range(int(rng.integers(1, 4))):
        add(inside, pick([["p"], ["p"], ["p", "h2"], ["ul li"], ["ol li"], ["p", "blockquote p"], ["table tr td"], ["div"], ["h3", "pre"]]), int(rng.integers(1, 9)), 1, 0.05)
        if rng.random() < 0.2:
            around(inside)
    for _ in range(int(rng.integers(0, 4))):
        around(path)
    return blocks, np.array(labels, np.float32)


def train_labeller(pages: DataFrame, sample: int = 200, layouts: int = 2000, seed: int = 5) -> BlockLabeller:
    """Train on ``layouts`` invented pages with texts of at most ``sample`` pages, chosen by a hash of the html.

    Of a block of text, the first 2,000 characters are used to fill a layout.
    """
    hashed = pages.select("html", F.xxhash64("html").alias("hash")).dropna()
    picked = [row["hash"] for row in hashed.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    chosen = hashed.filter(F.col("hash").isin(picked)).dropDuplicates(["hash"])
    texts = sorted({text[:2000] for row in chosen.collect() for _, text, _ in page_blocks(row["html"])}) or ["text"]
    rng = np.random.default_rng(seed)
    made = [made_up_page(texts, rng) for _ in range(layouts)]
    labeller = BlockLabeller.fresh(rng)
    labeller.learn([block_vectors(b) for b, _ in made], [y for _, y in made], rng)
    return labeller


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url, text, n_chars of every page.

    Blocks of the main text follow each other on lines of their own, with single
    spaces inside. A null or empty page, or one without main text, has an empty text.
    """
    held = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = []
            for _, some in slices(rows["html"].tolist(), 1 << 22):
                blocks = [page_blocks(html) for html in some]
                chances = held.value.label([block_vectors(b) for b in blocks])
                texts += ["\n".join(text for (_, text, _), p in zip(b, own) if p >= 0.5) for b, own in zip(blocks, chances)]
            yield pd.DataFrame({"page_id": rows["page_id"].astype("Int64"), "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark, folder: str) -> DataFrame:
    """The main text of every page of ``<folder>/pages.parquet``."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return main_text(pages, train_labeller(pages))
