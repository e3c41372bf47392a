"""Prepare a corpus of documents: drop toxic, repeated and leaked texts, mask personal data, encode.

``run`` applies the stages in order. Each stage gets all documents that the one before it
kept, read back from Parquet in the shared folder, and all but the last return the columns
that they were given. ``folder`` also holds the tables that a stage learns from or compares with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import decontaminate, neardup, pii, sentencepieces, toxicity
from adstar.llm.jobs import labelled_documents, table
from adstar.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold; missing texts stay."""
    grammar = toxicity.learn(labelled_documents(docs, table(spark, folder, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles, the one with the smallest id.

    Repeated rows of a document become one. Different texts that share an id stay if one of them
    does, and rows without an id stay.
    """
    found = neardup.near_duplicates(docs, size=5, threshold_percent=80)
    kept = found.where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", pii.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, and whether the ids decode to its text again."""
    encoded = sentencepieces.encode_documents(docs, sentencepieces.model_path())
    return encoded.select("doc_id", "n_tokens", "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus-{name}")
    return docs
