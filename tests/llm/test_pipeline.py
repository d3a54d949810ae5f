"""The stages of the pipeline one after the other, on documents made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from diskledger.sources.catalog import new_location

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def made_up_tables():
    """Clean documents with copies, near copies and odd rows among them, and toxic ones that repeat three words."""
    rng = np.random.default_rng(8)
    clean = [words(rng, 60) for _ in range(300)]
    toxic = []
    for _ in range(150):
        text = words(rng, 60).split()
        for at in rng.integers(0, 60, 4):
            text[at] = ["zorkish", "zorked", "blurg"][int(rng.integers(3))]
        toxic.append(" ".join(text))
    copies = [clean[0]] * 20 + [f"{clean[1]} {w}" for w in ("aa", "bb", "cc")]
    texts = [*clean, *toxic, *copies, None, "", " \n"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    labels = [(i, int(300 <= i < 450)) for i in range(len(texts))]
    return rows, labels


def stages(spark, rows, labels):
    """What each stage returns, each reading what the one before it wrote."""
    folder = new_location(spark, "test_pipeline")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = out[name] = spark.read.parquet(f"{folder}/{name}")
    return folder, out


def test_each_stage_works_on_what_the_one_before_kept(spark):
    rows, labels = made_up_tables()
    folder, out = stages(spark, rows, labels)
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert all(out[name].columns == [c.split()[0] for c in DOCS.split(", ")] for name in names[:-1])

    first, second, third = ([r.doc_id for r in out[name].collect()] for name in names[:3])
    toxic = {i for i, bad in labels if bad}
    assert len(toxic & set(first)) < 0.1 * len(toxic) and len(set(first) - toxic) > 0.97 * (len(rows) - len(toxic))
    # Of the copies and near copies, the first document stays.
    assert set(second) <= set(first) and len(second) == len(set(second))
    assert not set(second) & set(range(450, 473)) and {0, 1} <= set(first) & set(second)
    assert set(third) <= set(second)

    packed = out[names[3]].toPandas()
    assert set(packed.doc_id) == set(third) and packed.groupby("sequence_id").length.sum().max() <= 4096
    assert corpus_pipeline.run(spark, folder).count() == len(packed)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "a few words", "en", "s", 11)]], ids=["no documents", "no labels"])
def test_tables_without_documents_or_labels_pass_through(spark, rows):
    _, out = stages(spark, rows, [])
    assert out[corpus_pipeline.STAGES[0][0]].count() == len(rows)
    assert out[corpus_pipeline.STAGES[-1][0]].count() >= (len(rows) > 0)
