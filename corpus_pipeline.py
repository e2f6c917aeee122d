"""Preparation of a document corpus for training, as stages over whole tables.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read back as the next stage's documents.  All stages but the last
return the columns of `documents`.

A null text counts as an empty one.  Stages drop documents by their id: rows that
repeat an id stay or go together, and rows without one stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, common, decontaminate, langid, quality, simhash
from ledgerline.sources.catalog import table

# Documents can be long, so few of them go to a Python worker at once.
BATCH_DOCUMENTS = "1000"
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the ids in `dropped`; a document without an id stays."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for their language."""
    _small_batches(spark)
    found = common.materialise(quality.classify_quality(docs, table(spark, sf_dir, "labels"))
                               .filter("not accepted"), "rejected")
    return _without(docs, found)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language learned from the labelled ones."""
    _small_batches(spark)
    found = common.materialise(langid.identify_languages(docs, docs.filter(common.fold("doc_id", 3) != 1))
                               .filter("rejected"), "rejected")
    return _without(docs, found)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    _small_batches(spark)
    found = (simhash.near_duplicates(docs).filter("id <> component_id").select(F.col("id").alias("doc_id")))
    return _without(docs, common.materialise(found, "duplicates"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    _small_batches(spark)
    found = (decontaminate.contamination(docs, table(spark, sf_dir, "benchmark")).filter(F.size("spans") > 0)
             .select(F.col("id").alias("doc_id")))
    return _without(docs, common.materialise(found, "contaminated"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents: doc_id, token ids, and the text decoded from them."""
    _small_batches(spark)
    return bpe.encode_documents(docs, bpe.read_vocabulary()).select(
        F.col("id").alias("doc_id"), "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality classifier", good_text),
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", clean_of_benchmark),
    ("encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = common.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = common.materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
