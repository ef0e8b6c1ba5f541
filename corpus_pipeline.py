"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage reads what the stage before it kept. The table between two stages is written as
Parquet, so a lost executor or a restart costs at most one stage.

Ids may be missing or repeated, so the first stage gives each row a ``row_id``, in the order of the
ids and with missing ones last. The stages after it decide by that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.contamination import benchmark_passages
from tagloom.llm.corpus import read_corpus, read_documents, stored
from tagloom.llm.near_duplicates import near_duplicates
from tagloom.llm.packing import pack_documents
from tagloom.llm.repeats import remove_repeats
from tagloom.llm.toxicity import learn, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


ROW_AS_ID, ID_AGAIN = {"doc_id": "own_id", "row_id": "doc_id"}, {"doc_id": "row_id", "own_id": "doc_id"}


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples don't show to be toxic."""
    index = learn(docs, read_corpus(spark, sf_dir, "labels"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    clean = score_toxicity(ordered, index, keep=docs.columns).where("predicted = 0")
    return clean.select(*docs.columns, F.monotonically_increasing_id().alias("row_id"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    groups = near_duplicates(docs.withColumnsRenamed(ROW_AS_ID))
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(dropped, "row_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose all their words go."""
    left = remove_repeats(docs.withColumnsRenamed(ROW_AS_ID)).where("n_removed < n_words or n_words = 0").withColumnsRenamed(ID_AGAIN)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    leaks = benchmark_passages(docs.withColumnsRenamed(ROW_AS_ID), read_corpus(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("row_id")).distinct()
    return docs.join(stored(leaks, "leaks"), "row_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
