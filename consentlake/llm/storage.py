"""Intermediate tables and files on the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession) -> str:
    """Name a new, unused folder below ``spark.checkpoint.dir``.

    Only a session on one machine may do without that setting; it then gets a
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="consentlake-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame as a new Parquet table and return a read of it.

    This cuts the lineage, so lost executors cost no recomputation, and gives the
    optimizer the true size for its choice of join.
    """
    folder = new_folder(frame.sparkSession)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
