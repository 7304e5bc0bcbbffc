"""Merging of small files: rows, files, readers, and later applications. All rows are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from consentlake.sinks.lake import Lake
from consentlake.sinks.merging import merge_small_files
from tests.conftest import rows


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lake(spark, scratch_dir, f"merging_{uuid.uuid4().hex[:8]}")


def _batch(spark, number):
    day = F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 7 == 1, "it's a \\ day").otherwise(F.concat(F.lit("2024-03-0"), F.col("id") % 3))
    return spark.range(60, numPartitions=2).select((F.col("id") + 7 * (number // 2)).alias("n"), F.repeat(F.lit("x"), 9).alias("text"), day.alias("day"))


def _fill(spark, lake, batches=6):
    for number in range(batches):
        lake.append(_batch(spark, number), "readings", partition_by=("day",))


def test_merges_each_partition_and_keeps_its_rows(spark, lake):
    _fill(spark, lake)
    reader = lake.table("readings")
    files, before = reader.inputFiles(), rows(reader)
    report = merge_small_files(lake, "readings").collect()
    assert len(report) == 5 and sum(row.rows for row in report) == 360
    assert all(row.files_before > 1 and row.files_after == 1 for row in report)
    assert rows(lake.table("readings")) == before == rows(spark.read.schema(reader.schema).parquet(lake.location("readings")))
    assert len(files) == sum(row.files_before for row in report)

    merged = sorted(lake.table("readings").inputFiles())
    again = merge_small_files(lake, "readings").collect()
    assert sorted(lake.table("readings").inputFiles()) == merged and all(row.files_before == row.files_after == 1 for row in again)


def test_appends_and_later_applications_follow_the_merged_files(spark, lake):
    _fill(spark, lake, 2)
    merge_small_files(lake, "readings")
    lake.append(_batch(spark, 2), "readings", partition_by=("day",))
    before = rows(lake.table("readings"))
    assert sum(before.values()) == 180
    spark.sql(f"DROP TABLE {lake.qualified('readings')}")  # a new catalog doesn't know the table
    later = Lake(spark, lake.root, lake.database)
    assert rows(later.table("readings")) == before
    later.replace(_batch(spark, 9), "readings", partition_by=("day",))
    spark.sql(f"DROP TABLE {lake.qualified('readings')}")
    assert rows(Lake(spark, lake.root, lake.database).table("readings")) == rows(_batch(spark, 9))


def test_file_sizes_follow_the_target(spark, lake):
    wide = spark.range(40_000, numPartitions=8).select(F.sha2(F.col("id").cast("string"), 512).alias("text"), F.lit(1).alias("day"))
    lake.append(wide, "readings", partition_by=("day",))
    target = 1_500_000
    merge_small_files(lake, "readings", target)
    sizes = [row[0] for row in lake.table("readings").select("_metadata.file_size", "_metadata.file_path").distinct().collect()]
    assert len(sizes) > 2 and all(target / 2 <= size <= 2 * target for size in sizes)
    merge_small_files(lake, "readings", 10 * target)
    assert len(lake.table("readings").inputFiles()) == 1 and rows(lake.table("readings")) == rows(wide)


def test_refuses_tables_without_partitions(spark, lake):
    lake.replace(spark.range(3).toDF("n"), "plain")
    with pytest.raises(ValueError, match="partitions"):
        merge_small_files(lake, "plain")
