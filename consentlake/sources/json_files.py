"""Landing feeds stored as folders of JSON-lines files.

Every file below the folder is read, subfolders included
(``recursiveFileLookup``), as text, so no schema is inferred and no line can
fail the read.  Lines are then classified and typed by the same expressions
as the raw-lines table: keys match in any case, the last spelling wins, blank
lines are skipped and malformed lines are returned apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions import json_lines as j


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of each file below ``folder``, with its file path and arrival."""
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
    )


def read_feed(spark: SparkSession, folder: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of one feed's JSON-lines folder."""
    parsed = j.parse(read_lines(spark, folder)).withColumn("outcome", F.expr(j.OUTCOME))
    typed = parsed.where(F.col("outcome") == "accepted").selectExpr(*j.typed_columns(schemas.FEEDS[feed]))
    rejected = parsed.where(F.col("outcome") == "rejected").select("file_path", "value")
    return typed, rejected


def declare_feed_folder(spark: SparkSession, database: str, feed: str, folder: str) -> str:
    """Declare ``<feed>_landing`` in ``database`` over a JSON-lines folder.

    A text table over the folder (every file, subfolders included) holds the
    raw lines; a view parses them with the feed's typed columns, keys matched
    in any case, blank and malformed lines left out.  Both statements are
    ``IF NOT EXISTS`` and move no data.  Returns the view's qualified name.
    """
    raw, view = f"`{database}`.`{feed}_landing_lines`", f"`{database}`.`{feed}_landing`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {raw} (value string) USING text "
        f"OPTIONS ('recursiveFileLookup' 'true') LOCATION '{folder}'"
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {', '.join(j.typed_columns(schemas.FEEDS[feed]))} "
        f"FROM (SELECT value, {j.PARSED_ONCE} FROM (SELECT value, {j.PARSED} FROM {raw})) WHERE {j.ACCEPTED}"
    )
    return view
