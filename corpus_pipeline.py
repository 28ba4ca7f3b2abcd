"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept, with all their columns. Its result is
written before the next stage starts, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.credentials import masked
from carecast.llm.frames import read_table, stored
from carecast.llm.near_duplicates import without_near_duplicates
from carecast.llm.packing import pack_documents
from carecast.llm.quality import KEEP_SCORE, fit_quality
from carecast.llm.toxicity import REJECT_SCORE, fit_document_toxicity
from carecast.llm.vocabulary import ENGLISH_RANKS, vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity chain, fitted on the labelled ones, does not reject."""
    model = fit_document_toxicity(docs, read_table(spark, source_dir, "labels"))
    return docs.where(model.score(F.coalesce("text", F.lit("")))["toxic"] < REJECT_SCORE)


def drop_junk(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours vote for good quality."""
    model = fit_quality(docs, read_table(spark, source_dir, "labels"))
    return docs.where(model.score(F.coalesce("text", F.lit(""))) >= KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    clean = docs.withColumn("text", masked(F.col("text"), vocabulary_path(ENGLISH_RANKS)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs, vocabulary_path(ENGLISH_RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
