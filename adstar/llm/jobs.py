"""Jobs over stored tables: each takes the session and the folder that holds ``documents.parquet``.

Models are learned from two thirds of the labelled documents, chosen by a checksum of
their ids; the rest are marked as held out, so accuracy can be measured on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import (collocations, decontaminate, language, neardup, neighbours, pii, quality, sentencepieces, sharding, suffixes,
                        token_files, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()), sentencepieces.model_path())
    return language.identify(docs, model, held_out())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return neardup.near_duplicates(table(spark, folder, "documents"), size=3, threshold_percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge_quality(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards, and its shard if there were nine."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=8)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files, and list what the files hold."""
    return token_files.token_files(table(spark, folder, "documents"), token_files.tokenizer_path())


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text that they decode to."""
    encoded = sentencepieces.encode_texts(table(spark, folder, "documents"), sentencepieces.model_path())
    return encoded.select("doc_id", "n_tokens", F.sha2(F.col("ids_text").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(table(spark, folder, "documents"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a bounded sample of the labelled documents that are not held out."""
    chosen = toxicity.sampled_labels(labels.where(~held_out()))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    grammar = toxicity.learn(labelled_documents(docs, table(spark, folder, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), grammar).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the items."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shared_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return suffixes.shared_passages(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector, by Euclidean distance."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to five words that stand out in each language."""
    return collocations.collocations(table(spark, folder, "documents"))
