"""Continuous ingest of raw landing lines.

Each micro-batch classifies its lines, appends accepted lines' typed rows to
their feed's table, rejected lines to the quarantine table and every line's
outcome to an outcome table.  Each output is written into a folder named for
the batch id with overwrite, so a batch replayed after a failure replaces its
own earlier attempt: together with the checkpointed offsets every line lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from consentlake import schemas
from consentlake.functions import json_lines as j
from consentlake.sinks.lake import Lake
from consentlake.sources import raw_lines as r
from consentlake.streaming.zones import FILES_PER_BATCH, checkpoint_of, read_stream, run_to_completion, stream_lake

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)
OUTCOMES = "landing_line_outcomes"
QUARANTINE = "landing_quarantine"


def _write_batch(df: DataFrame, lake: Lake, name: str, batch_id: int) -> None:
    lake.put_part(df, name, batch_id, "batch_id")


def route_batch(lake: Lake):
    """The ``foreachBatch`` function routing one micro-batch of raw lines."""

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = r.classify(batch).persist()
        try:
            _write_batch(classified.select("line_id", "feed", "outcome"), lake, OUTCOMES, batch_id)
            _write_batch(
                classified.where(F.col("outcome") == "rejected").select("line_id", "feed", "path", "line_no", "value"),
                lake, QUARANTINE, batch_id,
            )
            for feed in schemas.FEEDS:
                _write_batch(r.typed_rows(classified, feed), lake, f"{feed}_landing", batch_id)
        finally:
            classified.unpersist()

    return route


def ingest_lines_stream(lines: DataFrame, lake: Lake, available_now: bool = True):
    """Start routing a stream of raw lines into the lake."""
    writer = (
        lines.writeStream.foreachBatch(route_batch(lake))
        .option("checkpointLocation", checkpoint_of(lake, "landing_lines_router"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def routed_table(lake: Lake, name: str) -> DataFrame:
    """A routed output read back across all batch folders."""
    return lake.table(name).drop("batch_id")


def stream_ingest_landing_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Route the raw lines incrementally; return each line's outcome."""
    lake = stream_lake(spark, landing)
    src = read_stream(spark, landing, LINES_SCHEMA, "landing_lines", max_files_per_trigger=FILES_PER_BATCH)
    run_to_completion(ingest_lines_stream(src, lake))
    return routed_table(lake, OUTCOMES)


def read_feed_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of every JSON-lines file below ``folder``, nested
    folders included, with each line's file and the file's arrival time."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
    )


def route_feed_files(lines: DataFrame, feed: str, lake: Lake, available_now: bool = True):
    """Route a stream of one feed's file lines: typed rows to ``<feed>_landing``,
    rejected lines to ``<feed>_quarantine``, blank lines skipped.  Each batch
    overwrites its own folders, so a replayed batch lands once."""
    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = j.parse(batch).withColumn("outcome", F.expr(j.OUTCOME)).persist()
        try:
            typed = parsed.where(F.col("outcome") == "accepted").selectExpr(
                "file_path", *j.typed_columns(schemas.FEEDS[feed]))
            _write_batch(typed, lake, f"{feed}_landing", batch_id)
            _write_batch(parsed.where(F.col("outcome") == "rejected").select("file_path", "value"),
                         lake, f"{feed}_quarantine", batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(route).option(
        "checkpointLocation", checkpoint_of(lake, f"{feed}_files_router"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
