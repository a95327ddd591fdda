"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all the documents that the one before it left.
Its result is saved as Parquet and read again as the next stage's input. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import bpe, jaccard_join, packing, quality, secrets
from clicktrail.llm.storage import saved


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and ``n_chars`` of its present text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much text."""
    judged = quality.clean_documents(docs).filter("kept")
    return with_text(docs, judged.withColumn("text", F.col("cleaned")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return with_text(docs, secrets.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and join the documents' tokens into full training sequences."""
    return packing.pack_documents(docs, bpe.tokenizer_path())


STAGES = [
    ("quality rules", clean),
    ("n-gram Jaccard join", deduplicate),
    ("secret scans", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
