"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows among the input.

All texts, chats, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from diskledger.llm import chat_examples, curve_shards, embedding_duplicates, fingerprints, licences, mixing, near_duplicates, packing, page_text, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def some_docs():
    rng = np.random.default_rng(1)
    base = words(rng, 300).split()
    texts = [" ".join(base), " ".join(base), *(" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(0, 300, 5))]
    texts += [words(rng, int(n)) for n in rng.integers(1, 400, 40)] + [words(rng, 12_000), "", None, None, "one", " \n\t"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(some_docs(), DOCS)


def jaccard(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in ((a or "").split(), (b or "").split()))
    return len(a & b) / len(a | b)


def test_near_duplicates_match_brute_force(docs):
    got = {(r.doc_id): r.class_id for r in near_duplicates.near_duplicate_documents(docs).collect()}
    rows = [r for r in some_docs() if r[0] is not None]
    label = {r[0]: r[0] for r in rows}
    pairs = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if (a[1] or "") == (b[1] or "") or (a[1] or "").split() and jaccard(a[1], b[1]) >= 0.8]
    for _ in rows:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert {k: v for k, v in got.items() if k is not None} == label


def test_texts_that_repeat_a_passage_share_a_bucket():
    rng = np.random.default_rng(3)
    for _ in range(40):
        own = words(rng, 400).split()
        once, often = near_duplicates.text_buckets([" ".join(own), " ".join(own[:130] * 100 + own[130:])])
        assert (once == often).any()


def test_one_document_of_each_class_stays_with_its_columns(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    classes = near_duplicates.near_duplicate_documents(docs).select("class_id").distinct().count()
    assert kept.count() == classes


def test_curve_steps_to_a_neighbouring_cell(spark):
    cells = spark.createDataFrame([(list(c),) for c in itertools.product(range(8), repeat=3)], "cell array<int>")
    rows = sorted(cells.select(curve_shards.curve_index("cell", 3, 3).alias("at"), "cell").collect())
    assert [r.at for r in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_hold_all_rows_evenly(docs):
    out = curve_shards.shard_documents(docs, 7).toPandas()
    sizes = out.groupby("shard").size()
    assert len(out) == docs.count() and len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)


def test_texts_with_a_common_beginning_get_levels_of_their_own(spark):
    counts = {None: 3, "": 1, **{f"https://site-{i:02}.example/": 2 + i % 5 for i in range(40)}, "https://site-07.example/a": 90}
    rows = spark.createDataFrame([(s,) for s, n in counts.items() for _ in range(n)], "source string")
    values = sorted((r.source or "") for r in rows.collect())
    edges = curve_shards.text_edges(rows, "source", 8)
    # The edge of a level is the value of the row that completes its share.
    assert edges == [values[-(-len(values) * i // 8) - 1] for i in range(1, 8)]
    assert curve_shards.text_edges(rows.limit(0), "source", 8) == []


def test_files_in_curve_order_are_narrow_in_every_column(spark, tmp_path):
    cells = [(f"https://site-{a:02}.example/", b, None if a else "x") for a in range(32) for b in range(32)]
    rows = spark.createDataFrame(cells, "source string, size long, lang string")
    path = str(tmp_path / "sorted")
    curve_shards.write_in_curve_order(rows, ["source", "size"], path, 16)
    back = spark.read.parquet(path)
    assert sorted(back.select("source", "size").collect()) == sorted(c[:2] for c in cells)
    spans = back.groupBy(F.input_file_name().alias("file")).agg(F.min("source"), F.max("source"), F.min("size"), F.max("size")).collect()
    read = lambda low, high, value: sum(r[low] <= value <= r[high] for r in spans) / len(spans)
    assert np.mean([read(1, 2, c[0]) for c in cells]) < 0.5 and np.mean([read(3, 4, c[1]) for c in cells]) < 0.5


def test_mix_takes_what_each_source_should_give(docs):
    out = mixing.words_taken(mixing.mix_documents(docs, block=64)).toPandas()
    assert len(out) == docs.count() and (out.taken <= 3 * out["size"]).all()
    by = out.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert ((by.target - by.taken).between(0, 1.001)).all() and abs(by.target.sum() - out["size"].sum()) < 1e-6 * out["size"].sum()
    read = mixing.mixed_documents(docs, block=64)
    assert read.columns == docs.columns and read.agg(F.sum(mixing.word_count())).first()[0] == out.taken.sum()


def test_mix_reads_sources_in_proportion_along_the_schedule(spark):
    texts = [("abc"[i % 3], i, "word " * (5 + i % 7)) for i in range(3000)]
    docs = spark.createDataFrame(texts, "source string, doc_id long, text string")
    pieces = mixing.mix_documents(docs, block=16).filter("length > 0").toPandas()
    assert pieces.slot.notna().all() and pieces.groupby("slot").length.sum().max() == 16
    # Weights 5, 2 and 1 share all words, and so does every stretch of the written mix.
    read = [r.source for r in mixing.mixed_documents(docs, block=16).collect()]
    for start in range(0, len(read) - 400, 200):
        shares = [read[start : start + 400].count(s) / 400 for s in "abc"]
        assert np.allclose(shares, [5 / 8, 2 / 8, 1 / 8], atol=0.03)


def brute_force_targets(sizes, repeats=3):
    """Targets by sharing out again until no source is above ``repeats`` times its size."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        rate = left / max(1, sum(w for s, w in weights.items() if s not in full))
        above = {s for s in sizes if s not in full and weights[s] * rate > repeats * sizes[s]}
        if not above:
            return {s: repeats * sizes[s] if s in full else weights[s] * rate for s in sizes}
        full |= above


def test_targets_match_brute_force(spark):
    rng = np.random.default_rng(5)
    for _ in range(3):
        sizes = {f"s{i}": int(10 ** rng.uniform(0, 5)) for i in range(8)}
        out = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
        assert {r.source: r.target for r in out.collect()} == pytest.approx(brute_force_targets(sizes))


def test_every_token_is_packed_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    out = packing.pack_documents(docs, path, 512).toPandas()
    texts = {r[0]: r[1] or "" for r in some_docs() if r[0] is not None}
    for piece in out.dropna(subset="doc_id").itertuples():
        ids = [*tokenizer.encode(texts[int(piece.doc_id)], add_special_tokens=False).ids, 2]
        part = ids[piece.start : piece.start + piece.length]
        assert len(ids) == piece.doc_tokens and zlib.crc32(np.array(part, "<u4").tobytes()) == piece.ids_crc32
    ordered = out.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= 512
    assert out.length.sum() == out.drop_duplicates(["doc_id", "doc_tokens"]).doc_tokens.sum() + out[out.doc_id == 3].length.sum() / 2


@pytest.mark.parametrize("name,by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_those_of_whole_texts(name, by_words):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, own = Tokenizer.from_file(path), packing.WordTokenizer(path)
    whole.encode_special_tokens = True
    assert own.by_words == by_words
    texts = ["Hello World", "a  b\n\tc ", "It's 1234 o'clock, isn't it?!", "Größe café cafe\u0301 İstanbul ΟΔΟΣ", "数字 ١٢٣ ½ ² привет हिन्दी"]
    texts += ["a <|endoftext|> b<|startoftext|>", "x_y __init__ a-b 'S", "\u00a0\u2003\u200b\x1c 🙂👍🏽", "", " "]
    for text in texts:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_chat_examples_give_the_turns_back(spark):
    said = [r"a\b <|end|> |> <|", "", None, "<", "\\", "x" * 50_000, "é\n<|assistant|>"]
    roles = ["system", "user", "assistant", "user", "assistant", "assistant", "user"]
    turns = spark.createDataFrame([(c, i, r, t) for c in (1, 2) for i, (r, t) in enumerate(zip(roles, said))], "conv_id long, turn long, role string, text string")
    examples = chat_examples.format_examples(turns)
    assert examples.filter("reply IS NOT NULL").count() == 6
    for row in chat_examples.read_back(examples).collect():
        learned = "".join(t or "" for r, t in zip(roles, said) if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (7, len(learned))
        whole = turns.filter("conv_id = 1").orderBy("turn").select(F.sha2(F.lit("".join(f"{r}\n{t or ''}\n" for r, t in zip(roles, said))), 256)).first()[0]
        assert row.turns_sha256 == whole


def test_fingerprints_tell_equal_texts_and_edits(spark):
    a = "\n".join(f"line {i} of some text" for i in range(60))
    rows = spark.createDataFrame([(1, a, a, "other"), (2, None, "", None), (3, a, a.replace("line 30 ", "row 30 "), a)], "doc_id long, text string, edited string, next_text string")
    one, two, three = fingerprints.fingerprint_versions(rows).orderBy("doc_id").collect()
    assert one.fingerprint == one.edited_fingerprint == three.fingerprint != three.edited_fingerprint
    assert one.near_edited == two.near_edited == 1.0 and one.near_next < 0.1 and 0.9 < three.near_edited < 1
    trees = rows.filter("doc_id = 3").select(fingerprints.merkle_tree("text").alias("t"), fingerprints.merkle_tree("edited").alias("e"))
    assert trees.select(fingerprints.changed_paragraphs(F.col("e"), F.col("t"))).first()[0] == [30]


def test_fingerprints_stay_alike_when_words_are_added_or_removed(spark):
    rng = np.random.default_rng(6)
    text = words(rng, 400)
    letters, signs = "".join(rng.choice(list("abcdefgh"), 3000)), "".join(chr(0x4E00 + int(c)) for c in rng.integers(0, 3000, 1000))
    pairs = [(text, "new " + text), (text, text.split(" ", 1)[1]), (text, text[:1200] + "new " + text[1200:])]
    pairs += [(t, "new " + t) for t in ("la " * 400, "one two three four " * 100, "to be or not " * 100)]
    pairs += [(t, "x" + t) for t in (letters, signs)]
    rows = spark.createDataFrame([(i, a, b, words(rng, 400)) for i, (a, b) in enumerate(pairs)], "doc_id long, text string, edited string, next_text string")
    out = fingerprints.fingerprint_versions(rows).orderBy("doc_id").collect()
    assert all(r.near_edited > 0.95 for r in out[:3] + out[6:]) and all(r.near_edited > 0.6 for r in out[3:6])
    assert all(r.near_next < 0.05 for r in out)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    x = [*(centres[rng.integers(0, 30, 400)] + rng.normal(0, 0.2, (400, 24)))]
    x += [x[0]] * 5
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], []]
    rows = [(i, [float(z) for z in v]) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_duplicates.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack(x) / np.linalg.norm(np.stack(x), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_page_text_leaves_out_what_surrounds_it(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <article><h1>Title &amp; more</h1><p>First   <b>part</b>\nof it.</p><p>Second.</p></article><div class="comments"><p>Nice.</p></div><footer>(c)</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    out = {r.page_id: r.text for r in page_text.main_text(pages, page_text.train_labeller(pages)).collect()}
    assert out == {1: "Title & more\nFirst part of it.\nSecond.", 2: "", 3: ""}


def test_licences_are_found_also_when_changed(spark):
    grant = licences.LICENCE_TEXTS[2][1].split()
    changed = " ".join(grant[:20] + ["new"] + grant[22:])
    rows = spark.createDataFrame([(1, "é code. Released under the MIT license. End"), (2, changed), (3, "the license of the words"), (4, None)], "doc_id long, text string")
    out = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert [(x.licence, x.start, x.end) for x in out[1]] == [("MIT", 8, 38)]
    assert out[2][0].licence == "MIT" and 0.9 < out[2][0].coverage < 1 and out[3] == out[4] == []


def test_pages_keep_formulas_and_text_after_an_open_head():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    texts = lambda html: [text for _, text, _ in page_text.page_blocks(html)]
    assert texts(f"<body><p>So {formula} holds.</p><p>Next.</p>") == ["So x=2 holds.", "Next."]
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><script>var a;</script>\n"
    assert texts(f"{head}<article><p>First.</p></article>") == texts(f"{head}</head><body><p>First.") == texts(f"{head}First.") == ["First."]
    assert texts(f"{head}<b>First</b> part.<p>Second.") == ["First part.", "Second."]


def test_every_word_of_a_block_counts():
    start = "It begins like any other part of a long text and goes on for quite a while before it says"
    one, other = page_text.block_vectors([((), f"{start} {end}", 0) for end in ("subscribe", "mountains")])
    assert (one != other).any()


def found_licences(texts):
    found = [[] for _ in texts]
    for text, name, share, start, end in licences.find_licences(texts, licences.LicenceIndex.build(licences.LICENCE_TEXTS)):
        found[text].append((name, share, start, end))
    return found


def test_every_licence_gets_its_own_name_and_whole_span():
    texts = [(name, " ".join(text.split())) for name, text in licences.LICENCE_TEXTS]
    names = {name for name, _ in texts}
    assert {"AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "Apache-2.0"} <= names
    for (name, text), found in zip(texts, found_licences(["Some words. " + text + " Other words." for _, text in texts])):
        assert [(n, share) for n, share, _, _ in found] == [(name, 1.0)]
        assert found[0][2] <= 14 and found[0][3] >= len(text) + 8


def test_short_notices_are_found_with_any_one_word_changed():
    lines = {"Licensed under CC BY 4 0": "CC-BY-4.0", "Released under the MIT License": "MIT", "Licensed under the MIT License": "MIT"}
    cases = []
    for line, name in lines.items():
        own = line.split()
        # Without the one word that names it, a line could mean any licence.
        cases += [(" ".join(["so", *own[:i], "changed", *own[i + 1 :], "and"]), [name] if own[i] != "MIT" else []) for i in range(len(own))]
    assert [[n for n, *_ in found] for found in found_licences([text for text, _ in cases])] == [names for _, names in cases]


def test_toxic_words_are_learned_from_document_labels(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(700):
        text, bad = words(rng, 60).split(), i % 3 == 0
        for at in rng.integers(0, 60, 3 * bad):
            text[at] = ["Zorkish", "zorked", "blurg"][int(rng.integers(3))]
        rows.append((i, " ".join(text), int(bad)))
    rows += [(900, None, 0), (901, "", 0), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 500").select("doc_id", "toxic"))
    out = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert np.mean([out[i].predicted == bad for i, _, bad in rows[500:700]]) > 0.95
    assert out[900].predicted == out[901].predicted == 0 and out[501].spans


@pytest.mark.parametrize("make", [near_duplicates.near_duplicate_documents, curve_shards.shard_documents, mixing.mix_documents, mixing.mixed_documents, licences.scan_licences])
def test_empty_tables_give_empty_results(docs, make):
    assert make(docs.limit(0)).count() == 0


def test_without_labels_every_document_is_clean(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    for none in (labels, labels.limit(0)):
        scored = toxicity.score_documents(docs, toxicity.train_toxicity(docs, none)).collect()
        assert [(r.predicted, r.spans) for r in scored] == [(0, [])] * 3
        assert toxicity.without_toxic(docs, none).count() == 3
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_a_very_long_page_is_labelled_in_bounded_memory():
    cell = (("table", "tr", "td"), "some cell of a table", 0)
    rng = np.random.default_rng(4)
    short = [[cell] * int(n) for n in rng.integers(1, 60, 255)]
    labeller = page_text.BlockLabeller.fresh(rng)
    pages = [page_text.block_vectors(b) for b in [[cell] * 20_000, *short]]
    tracemalloc.start()
    together = labeller.label(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * pages[0].nbytes + 50_000_000
    for page, chances in zip(pages[1:20], together[1:20]):
        assert np.allclose(labeller._run(*page_text._padded([page])[::2])[0][0], chances, atol=1e-5)


def test_training_holds_long_texts_in_little_memory():
    # Made up for the test: two million words, but only 500 different ones.
    rng = np.random.default_rng(1)
    words = np.array([f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(500)])
    texts = [" ".join(rng.choice(words, 5000)) for _ in range(400)]
    tracemalloc.start()
    toxicity.train_on(texts, np.arange(400) % 2 == 0, steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6
