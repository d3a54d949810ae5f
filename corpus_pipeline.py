"""A training corpus from raw documents: clean, deduplicate, mix, pack.

Each stage reads what the one before it has written, so a run that is stopped
loses one stage at most, and every stage's result can be looked at.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from diskledger.llm.mixing import mixed_documents
from diskledger.llm.near_duplicates import without_near_duplicates
from diskledger.llm.packing import pack_documents
from diskledger.llm.toxicity import without_toxic
from diskledger.sources.catalog import materialize, table_path


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones does not find toxic."""
    return without_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", clean), ("near_duplicates", deduplicate), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus_{name}")
    return docs
