"""Spelling variants, repeated passages and fill-in-middle examples against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from diskledger.llm import middle_filling, repeats, spelling

DOCS = "doc_id long, text string, lang string, source string, word string, n long, spans string"


def as_docs(spark, rows):
    return spark.createDataFrame([(i, t, None, None, "clash", None, "clash") for i, t in rows], DOCS)


# --- spelling ---------------------------------------------------------------


def edits(word, letters):
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    out |= {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) if j <= len(word) for c in letters}
    return out - {word}


def expected_variants(words, shortest=5, fewest=3):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= shortest and k >= fewest}
    letters = set("".join(n))
    out, form = {}, {}
    for w in n:
        near = sorted((v for v in edits(w, letters) if v in n), key=lambda v: (-n[v], v))
        form[w] = near[0] if near and n[near[0]] >= 2 * n[w] else None
        out[w] = (len(near), form[w])
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (out[w][1], root, n[w], out[w][0], n.get(out[w][1]))
    return out


@pytest.mark.parametrize("cell_words", [40, 20_000])
def test_variants_equal_all_edits_of_every_word(spark, cell_words):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcé"), rng.integers(4, 9))) for _ in range(6000)]
    # A chain of ever commoner words, anagrams, a long word, letters beyond Latin, and a null.
    words += [w for i in range(6) for w in ["chainlink" + "x" * i] * (3 * 2**i)]
    words += ["listen", "silent", "enlist"] * 3 + ["z" * 3000, "z" * 2999] * 3 + ["мирный", "мирная", "мирны"] * 4 + [None, "", "few"]
    table = spark.createDataFrame([(w, "clash") for w in words], "word string, form string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table, cell_words=cell_words).collect()}
    assert got == expected_variants(words)


def test_words_are_runs_of_latin_letters(spark):
    row = spark.createDataFrame([("Ärger's WORT7übel\nx", None)], "t string, u string").select(spelling.words_of("t"), spelling.words_of("u")).first()
    assert row[0] == ["Ärger", "s", "wort", "übel", "x"] and row[1] is None


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


# --- repeated passages ------------------------------------------------------


def expected_without_repeats(rows, length):
    out = []
    words = [((2**63 - 1) if i is None else i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - length + 1):
            run = tuple(w[i : i + length])
            first[run] = min(first.get(run, doc), doc)
    for (i, _), (doc, w) in zip(rows, words):
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < doc for j in range(k, k + length)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length,anchor", [(50, 15), (12, 5)])
def test_repeats_equal_a_comparison_of_all_stretches(spark, length, anchor):
    rng = np.random.default_rng(11)

    def some(n):
        return ["w" + str(x) for x in rng.integers(0, 500, n)]

    shared = some(3 * length)
    texts = [some(int(n)) for n in rng.integers(0, 6 * length, 30)]
    for cut in range(0, 2 * length, 3):  # parts of one passage, some just too short, inside other words
        texts.append(some(int(rng.integers(0, 40))) + shared[cut : cut + length + int(rng.integers(-3, 20))] + some(int(rng.integers(0, 40))))
    texts += [shared, shared * 2, ["same"] * (4 * length), ["same"] * (2 * length), some(9000), []]
    rows = [(int(i), " \n".join(t)) for i, t in zip(rng.permutation(len(texts)), texts)]
    rows += [(900 + i, rows[j][1]) for i, j in enumerate([3, 3, 31, 40])]  # copies
    rows += [(5000, None), (None, " ".join(shared)), (None, " ".join(shared)), (901, " ".join(some(80) + shared)), rows[35]]
    got = repeats.without_repeats(as_docs(spark, rows), length, anchor).collect()
    removed = [(r.doc_id, r.n_words, sum(s.after - s.first for s in r.spans), r.kept) for r in got]
    assert sorted(removed, key=str) == expected_without_repeats(rows, length)


def test_no_documents_have_no_repeats(spark):
    assert repeats.without_repeats(as_docs(spark, [])).collect() == []


# --- fill in the middle -----------------------------------------------------


def expected_middle(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_cuts_of_the_listed_units(spark):
    rng = np.random.default_rng(5)
    passage = "".join(rng.choice(list("abcdeF é,\n𝄞"), 3000))
    texts = ["", None, "x", " ", "a<S>b", "<", "P>", "<P", "word " * 20_000, "a" * 5000, "<P<S", passage]
    texts += [passage[i : i + int(rng.integers(1, 3000))] + "".join(rng.choice(list("xyZ. "), int(rng.integers(0, 900)))) for i in range(120)]
    rows = [*enumerate(texts), (None, "no id"), (11, passage)]
    made = middle_filling.fill_in_middle(as_docs(spark, rows)).withColumn("restored", middle_filling.restored()).collect()
    assert sorted((tuple(r)[:6] for r in made), key=str) == sorted(itertools.starmap(expected_middle, rows), key=str)
    assert Counter(r.restored for r in made) == Counter(t or "" for _, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_shared_passages_are_cut_into_equal_chunks():
    rng = np.random.default_rng(6)
    passage, before = ("".join(rng.choice(list("abcdefgh "), n)) for n in (20_000, 333))

    def chunks(text):
        ends = middle_filling.chunk_ends(text)
        assert ends[-1] == len(text)
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    assert len(chunks(passage) & chunks(before + passage)) >= len(chunks(passage)) - 3 > 10


def test_chunks_do_not_depend_on_pieces(monkeypatch):
    text = "".join(np.random.default_rng(8).choice(list("abcdefgh "), 9000))
    whole = middle_filling.chunk_ends(text)
    monkeypatch.setattr(middle_filling, "PIECE", 1000)
    assert (middle_filling.chunk_ends(text) == whole).all()


def test_no_documents_have_no_middles(spark):
    made = middle_filling.fill_in_middle(as_docs(spark, []))
    assert made.withColumn("restored", F.lower("output")).collect() == []
