"""The text-corpus operators applied to the tables of a folder, each as a job of ``(spark, location)``.

``location`` holds ``documents``, ``pages`` and ``embeddings`` as Parquet. Every job works on all
rows of its table and reduces the operator's output to ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    bpe,
    jaccard_join,
    language_model,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    secrets,
    sharding,
    warc,
)


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def encode_and_decode(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    docs = documents(spark, location).select("doc_id", "text")
    return bpe.encode_and_decode_documents(docs, bpe.tokenizer_path()).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def shard_by_bytes(spark: SparkSession, location: str) -> DataFrame:
    """Sixteen shards of equal bytes in the order of document ids."""
    return sharding.shard_documents(documents(spark, location)).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, location: str) -> DataFrame:
    """The counts and verdict of line-first cleaning, per document."""
    return quality.clean_documents(documents(spark, location).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
    )


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page as a WARC record, read back from the archive."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return warc.read_archive(*warc.write_archive(pages)).select(
        F.col("page").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def pack_sequences(spark: SparkSession, location: str) -> DataFrame:
    """The pieces of packed training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(documents(spark, location), bpe.tokenizer_path())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )


def group_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """The component of each document under links of 90 percent equal three-word shingles."""
    groups = jaccard_join.group_similar(documents(spark, location), words_each=3, percent=90)
    return jaccard_join.smallest_in_group(groups).select(F.col("doc").alias("doc_id"), "n_shingles", "component_id")


def scan_licenses(spark: SparkSession, location: str) -> DataFrame:
    """The licences found in each document, with the closest passage's score; one row per licence."""
    found = licenses.find_licenses(documents(spark, location).select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("match")).select("doc_id", "match.license", "match.dice")


def scan_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts of credentials by kind and where they stand, per document."""
    found = secrets.find_secrets(documents(spark, location).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "novel")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.listed(base).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        count("novel"),
    )


def score_texts(spark: SparkSession, location: str) -> DataFrame:
    """Log probabilities of each document under the attention model and a plain word model."""
    scored = language_model.score_documents(documents(spark, location), bpe.tokenizer_path())
    return scored.select(
        F.col("doc").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet")
    found = neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, sources weighing 5, 2, 1 in turn."""
    pieces = mixing.mix_sources(documents(spark, location), weights=(5, 2, 1), share=1.5, most=2.0)
    taken = pieces.groupBy("row", "doc", "size", "source_size", "target").agg(F.sum("length").alias("taken"))
    return taken.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken")
