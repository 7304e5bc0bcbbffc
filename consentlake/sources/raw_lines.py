"""Raw landing lines: classification, typed ingest, quarantine and profiles.

The input is one row per line with ``line_id``, ``path`` (``landing/<feed>/…``,
at any folder depth), ``line_no``, ``value`` and ``arrived_at``.  Every job here
is a projection or a grouped aggregate over that table, so it scales with the
number of lines and never gathers a file or a feed into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions import json_lines as j


def classify(lines: DataFrame) -> DataFrame:
    """Lines with ``feed``, ``outcome`` (blank/rejected/accepted), ``nested`` and
    ``_w``, the sentinel-wrapped parse whose first element is the object of an
    accepted line."""
    return (
        j.parse(lines)
        .withColumn("outcome", F.expr(j.OUTCOME))
        .withColumn("feed", F.expr(j.FEED))
        .withColumn("nested", F.expr(j.NESTED))
    )


def typed_rows(classified: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Typed rows of one feed's accepted lines from already classified lines, with
    the line's own columns named in ``keep``."""
    mine = classified.where(F.col("path").startswith(f"landing/{feed}/") & (F.col("outcome") == "accepted"))
    return mine.selectExpr("line_id", *keep, *j.typed_columns(schemas.FEEDS[feed]))


def ingest_feed(lines: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Typed rows of one feed's accepted lines, keyed by ``line_id``."""
    return typed_rows(classify(lines.where(F.col("path").startswith(f"landing/{feed}/"))), feed, *keep)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object, kept for inspection."""
    c = classify(lines)
    return c.where(F.col("outcome") == "rejected").select("line_id", "feed", "path", "line_no", "value")


def scan_summary(lines: DataFrame) -> DataFrame:
    """Per feed: files and non-blank lines, and those in nested (replay) folders."""
    c = classify(lines).where(F.col("feed") != "")
    non_blank = F.col("outcome") != "blank"
    return c.groupBy("feed").agg(
        F.countDistinct("path").alias("files"),
        F.countDistinct(F.when(F.col("nested"), F.col("path"))).alias("nested_files"),
        F.count_if(non_blank).alias("lines"),
        F.count_if(non_blank & F.col("nested")).alias("nested_lines"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: feed, line outcomes, first arrival, nested flag."""
    c = classify(lines)
    return c.groupBy("path").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "blank").alias("blank_lines"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected_lines"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted_lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.first("nested").alias("nested"),
    )


def key_profile(lines: DataFrame) -> DataFrame:
    """Per feed and top-level key as spelled: lines holding it, and the JSON
    kind (null, string, number) of its last occurrence in each line."""
    c = classify(lines).where(F.col("outcome") == "accepted")
    entries = F.map_entries(F.try_element_at(F.col("_w"), F.lit(1)))
    keys = F.transform(entries, lambda e: e["key"])
    # Within the line, the entry after which its key doesn't come again.
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    last = c.select("feed", F.explode(last).alias("e")).select("feed", F.col("e.key").alias("key"), F.expr("schema_of_variant(e.value)").alias("kind"))
    number = F.col("kind").isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | F.col(
        "kind").startswith("DECIMAL")
    return last.groupBy("feed", "key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "VOID").alias("null_lines"),
        F.count_if(F.col("kind") == "STRING").alias("string_lines"),
        F.count_if(number).alias("number_lines"),
    )


def reading_lags(lines: DataFrame) -> DataFrame:
    """Per accepted reading line: feed, reading instant, arrival and lag in ms.

    Lines with a NULL reading instant are left out.
    """
    arrival_ms = F.floor(F.unix_micros("arrived_at") / 1000).cast("bigint")
    parts = []
    for feed, time_col in (("accelerometer", "timestamp"), ("step_trainer", "sensorreadingtime")):
        typed = ingest_feed(lines, feed, "arrived_at").select("line_id", "arrived_at", F.col(time_col).alias("reading_time"))
        parts.append(typed.withColumn("feed", F.lit(feed)))
    readings = parts[0].unionByName(parts[1]).where(F.col("reading_time").isNotNull())
    # try_subtract: an absurd instant from a raw line gives a NULL lag, not an
    # arithmetic overflow that fails the job.
    return readings.select(
        "line_id", "feed", "reading_time", "arrived_at",
        F.try_subtract(arrival_ms, F.col("reading_time")).alias("lag_ms"),
    )


def late_arrivals(lines: DataFrame, threshold_ms: int = 86_400_000) -> DataFrame:
    """Reading lines that landed more than ``threshold_ms`` after the reading."""
    return reading_lags(lines).where(F.col("lag_ms") > threshold_ms)


def lag_profile(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per reading feed: line count, approximate median and 99th percentile of
    the arrival lag (rank error at most lines / ``accuracy``), exact maximum."""
    lags = reading_lags(lines).where(F.col("lag_ms").isNotNull())
    return lags.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("lag_ms", 0.5, accuracy).cast("bigint").alias("p50_lag_ms"),
        F.percentile_approx("lag_ms", 0.99, accuracy).cast("bigint").alias("p99_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
