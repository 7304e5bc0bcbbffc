"""From raw documents to packed training sequences, in stages that are stored one by one.

``run(spark, folder)`` applies all stages to the folder's ``documents`` table. Each stage is
written as Parquet and read again by the next, so a lost executor never costs more than the
stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.llm import host_quality, near_duplicates, packing, secret_links, winnowing
from consentlake.llm.queries import tokenizer_file
from consentlake.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source does."""
    return host_quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the folder's ``benchmark`` table."""
    return winnowing.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact secrets in the texts."""
    return secret_links.redact_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts' tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
