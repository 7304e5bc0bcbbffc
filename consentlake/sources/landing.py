"""Typed landing feeds.

Landing tables are read with their declared column types and lower-case
names, whatever case or numeric width the stored files use, so the zone
rules never depend on schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consentlake import schemas
from consentlake.sources.json_files import read_feed


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: names matched ignoring case, then cast.

    A declared column the input lacks reads as NULL, so an absent key in every
    record still yields the column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(df[f"`{source}`"].alias(field.name))
        else:
            # try_cast: a value that does not fit the declared type reads as NULL
            # instead of failing the job.
            cols.append(df[f"`{source}`"].try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_feed_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one landing table stored as Parquet and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


@dataclass(frozen=True)
class LandingFeeds:
    """The three landing feeds as typed DataFrames."""

    customer: DataFrame
    accelerometer: DataFrame
    step_trainer: DataFrame


def table_path(folder: str, name: str) -> str:
    """The Parquet path of input table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str) -> LandingFeeds:
    """Read the three feeds of a landing folder.

    A feed is the Parquet table ``<feed>_landing.parquet`` or, where there is none, the
    folder ``<feed>`` of JSON-lines files, subfolders included. Blank lines of these are
    skipped; ``read_feed`` returns the malformed ones.
    """

    def read(feed: str) -> DataFrame:
        try:
            return read_feed_table(spark, table_path(folder, f"{feed}_landing"), schemas.FEEDS[feed])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return read_feed(spark, f"{folder.rstrip('/')}/{feed}", feed)[0]

    return LandingFeeds(**{feed: read(feed) for feed in ("customer", "accelerometer", "step_trainer")})


def read_landing_files(spark: SparkSession, files: dict[str, list[str]]) -> LandingFeeds:
    """Read some files of each feed, Parquet or JSON lines; a feed without files is empty."""

    def read(feed: str) -> DataFrame:
        paths = files.get(feed)
        if not paths:
            return spark.createDataFrame([], schemas.FEEDS[feed])
        if paths[0].endswith(".parquet"):
            return conform(spark.read.parquet(*paths), schemas.FEEDS[feed])
        return read_feed(spark, paths, feed)[0]

    return LandingFeeds(**{feed: read(feed) for feed in ("customer", "accelerometer", "step_trainer")})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read any other input table (raw lines, erasure requests) as stored."""
    return spark.read.parquet(table_path(folder, name))
