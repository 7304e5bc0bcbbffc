"""Merge the small files that streams and repeated appends leave in a partitioned table.

A partition that has several small files, or one that is too large, is written anew into a
folder of its own, with its rows in their former order. When all of it is there, the table is
pointed at the new folder. Old files stay where they are, so a reader that started before
finishes with the rows it began with, and a run that stops changes nothing. All other
partitions are neither read nor written.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlake.sinks.lake import PART, Lake

TARGET = 134_217_728
#: Merged files can turn out smaller than the sum of their parts; then they are merged again.
PASSES = 3


def _files(table: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data file: its partition, path, size and number of rows."""
    files = table.select(*keys, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return files.groupBy(*keys, "path", "bytes").agg(F.count("*").alias("rows"))


def _same(one: DataFrame, other: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [one[key].eqNullSafe(other[key]) for key in keys])


def merge_small_files(lake: Lake, name: str, target: int = TARGET) -> DataFrame:
    """Merge the files of a partitioned Parquet table; report each partition's rows and files.

    Afterwards a partition has at most one file below half of ``target`` bytes, and none above
    twice as much. Nothing may be appended while this runs.
    """
    spark = lake.spark
    stored = lake.table(name)
    keys = [column.name for column in spark.catalog.listColumns(lake.qualified(name)) if column.isPartition]
    if not keys or PART in keys:
        raise ValueError(f"{name} isn't a table of appended partitions")
    data = [column for column in stored.columns if column not in keys]

    small, large = F.col("bytes") < target / 2, F.col("bytes") > 2 * target
    summary = (F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), ((F.count_if(small) > 1) | (F.count_if(large) > 0)).alias("due"))
    state = lambda: _files(lake.table(name), keys).groupBy(*keys).agg(*summary).collect()  # one row per partition
    before = after = state()
    for _ in range(PASSES):
        due = [row for row in after if row.due]
        if not due:
            break
        plan, outputs = [], 0
        for number, row in enumerate(due):
            count = max(1, round(row.bytes / target))
            plan.append((*[row[key] for key in keys], number, outputs, count, row.bytes))
            outputs += count
        schema = ", ".join(f"`{key}` {stored.schema[key].dataType.simpleString()}" for key in keys)
        plans = spark.createDataFrame(plan, f"{schema}, merged int, first int, count int, total bigint")

        # Only these partitions are listed and read. A file's place among the bytes of its
        # partition says which new file, or files, its rows go to.
        hashes = [row[0] for row in plans.select(F.xxhash64(*keys)).collect()]
        rows = lake.table(name).where(F.xxhash64(*keys).isin(hashes))
        earlier = Window.partitionBy(*keys).orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
        files = _files(rows, keys).withColumn("start", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
        places = files.join(plans, _same(files, plans, keys)).select("path", "start", "bytes", "rows", "merged", "first", "count", "total")
        placed = rows.select(*data, F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row_index")).join(
            places.select(F.col("path"), F.struct("*").alias("place")), "path"
        )
        share = (F.col("place.start") + F.col("place.bytes") * (F.col("row_index") + 0.5) / F.col("place.rows")) / F.col("place.total")
        output = F.col("place.first") + F.least(F.floor(share * F.col("place.count")), F.col("place.count") - 1)
        folder = f"{lake.location('_merged')}/{name}/{uuid.uuid4().hex}"
        (
            placed.repartitionById(outputs, output.cast("int")).sortWithinPartitions("place.merged", "path", "row_index")
            .select(*data, "place.merged").write.partitionBy("merged").parquet(folder)
        )
        lake.move_partitions(name, [({key: row[key] for key in keys}, f"{folder}/merged={number}") for number, row in enumerate(due)])
        after = state()

    files_after = {tuple(row[key] for key in keys): row.files for row in after}
    report = [(*[row[key] for key in keys], row.rows, row.files, files_after[tuple(row[key] for key in keys)]) for row in before]
    schema = ", ".join(f"`{key}` {stored.schema[key].dataType.simpleString()}" for key in keys)
    return spark.createDataFrame(report, f"{schema}, rows bigint, files_before bigint, files_after bigint")
