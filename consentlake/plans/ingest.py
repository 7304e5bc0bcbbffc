"""Ingest jobs over the raw landing lines.

The raw lines table (``landing_lines``) holds every line of every landed file.
Ingest routes each non-blank line either to its feed's typed rows or to a
quarantine table, so malformed input never stops a run and stays
inspectable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions import json_lines as j
from consentlake.sinks.lake import Lake
from consentlake.sources import raw_lines as r
from consentlake.sources.landing import read_table, table_path

LINES_TABLE = "landing_lines"
QUARANTINE_TABLE = "landing_quarantine"


def _lines(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, LINES_TABLE)


def _ingest(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    lines = _lines(spark, landing)
    lake = Lake.for_source(spark, landing)
    rejects = r.quarantine(lines).where(F.col("feed") == feed)
    lake.replace(rejects, f"{feed}_quarantine")
    return r.ingest_feed(lines, feed)


def ingest_customer_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Typed customer records from the raw customer lines; rejects quarantined."""
    return _ingest(spark, landing, "customer")


def ingest_accelerometer_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Typed phone readings from the raw accelerometer lines; rejects quarantined."""
    return _ingest(spark, landing, "accelerometer")


def ingest_step_trainer_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Typed device readings from the raw step trainer lines; rejects quarantined."""
    return _ingest(spark, landing, "step_trainer")


def quarantine_malformed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Store every rejected line of every feed in the quarantine table."""
    lake = Lake.for_source(spark, landing)
    return lake.replace(r.quarantine(_lines(spark, landing)), QUARANTINE_TABLE)


def scan_json_recursive(spark: SparkSession, landing: str) -> DataFrame:
    """Files and non-blank lines per feed, with those below replay/ folders."""
    return r.scan_summary(_lines(spark, landing))


def profile_json_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Top-level JSON keys per feed exactly as spelled, with value kinds."""
    return r.key_profile(_lines(spark, landing))


def landing_file_inventory(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed file with its line outcomes and first arrival."""
    return r.file_inventory(_lines(spark, landing))


def late_arrivals(spark: SparkSession, landing: str) -> DataFrame:
    """Reading lines that landed more than a day after the reading."""
    return r.late_arrivals(_lines(spark, landing))


def arrival_lag_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate median and 99th percentile arrival lag per reading feed."""
    return r.lag_profile(_lines(spark, landing))


def register_landing_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Declare the raw lines table and one typed view per feed over it; count.

    The views parse the lines on read, so declaring moves no data; both
    statements are ``IF NOT EXISTS``, so declaring again changes nothing.
    """
    lake = Lake.for_source(spark, landing, suffix="_landing")
    db = lake.database
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{db}`.`{LINES_TABLE}` USING parquet "
        f"LOCATION '{table_path(landing, LINES_TABLE)}'"
    )
    counts = []
    for feed, schema in schemas.FEEDS.items():
        name = f"{feed}_landing"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{db}`.`{name}` AS SELECT {', '.join(j.typed_columns(schema))} "
            f"FROM (SELECT value, {j.PARSED_ONCE} FROM (SELECT value, {j.PARSED} FROM `{db}`.`{LINES_TABLE}` "
            f"WHERE startswith(path, 'landing/{feed}/'))) WHERE {j.ACCEPTED}"
        )
        counts.append(spark.table(f"`{db}`.`{name}`").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
