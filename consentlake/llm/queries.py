"""Runnable jobs: each applies one operator to a whole table of a folder and reports per row.

Every job is a function of (spark, folder), where the folder holds the tables
``documents``, ``benchmark`` and ``pages`` as Parquet. Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import (
    byte_shards,
    chat_layouts,
    collocations,
    host_quality,
    lexical_search,
    near_duplicates,
    packing,
    page_wrappers,
    secret_links,
    token_store,
    unigram_counts,
    warc_bundles,
    winnowing,
)
from consentlake.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, its base verdict, its host's verdict, and whether it is kept."""
    judged = host_quality.judged_documents(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept", "host_failure_rate", "host_rejected",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by kind, a digest of the certain ones, and all spans."""
    found = secret_links.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    certain = F.filter("spans", lambda s: s["kind"].isin(secret_links.BASE))
    return found.select(
        "doc_id", *map(count, secret_links.BASE), F.sha2(secret_links.listed(certain), 256).alias("base_sha256"),
        secret_links.listed(F.col("spans")).alias("spans"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that lie in benchmark passages, and the items these come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = winnowing.find_passages(docs, _table(spark, folder, "benchmark"))
    # Each column is used once here, so the optimizer sees that the join needs no texts.
    counted = found.select("row.doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), "items")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: payload size and digest, record type, reference."""
    archives = new_folder(spark)
    index = warc_bundles.write_archives(_table(spark, folder, "pages"), archives)
    return warc_bundles.read_archives(spark, archives, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token ids and read them back: place, number and checksum."""
    docs = _table(spark, folder, "documents")
    manifest = token_store.write_tokens(docs, new_folder(spark), tokenizer_file("byte_bpe_50k.json"), end_id=2, plain=False)
    return token_store.read_tokens(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_wrappers.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations (rows by turn), read them back, and digest turns and loss text."""
    records = chat_layouts.records_from_rows(rows)
    read = chat_layouts.read_formatted(chat_layouts.format_records(records))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens under a unigram vocabulary."""
    return unigram_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences: each piece's place and checksum."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, plain=False)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies (similarity 0.85), and the one that is kept."""
    return near_duplicates.group_documents(_table(spark, folder, "documents"), percent=85)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words whose words most keep company."""
    found = collocations.top_phrases(_table(spark, folder, "documents"), count=2000)
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into eight shards of nearly equal bytes and read them back: place and checksum."""
    placed = byte_shards.write_shards(_table(spark, folder, "documents").select("doc_id", "text"), shards=8)
    return placed.select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
