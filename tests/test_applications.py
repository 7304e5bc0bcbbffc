"""Tables must outlive the application that stored them."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators import audits
from consentlake.operators.checks import CheckFailed
from consentlake.plans.stores import merge_latest
from consentlake.plans.zones import store_training_table
from consentlake.sinks.lake import Lake, SchemaChangeRefused
from consentlake.sources.landing import read_landing
from consentlake.streaming import zones as streams
from tests.conftest import data_dir, rows

FIRST = """
import sys
from consentlake.plans.stores import merge_latest
from consentlake.session import build_session
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import read_landing
root, landing = sys.argv[1:]
spark = build_session("first", master="local[2]", shuffle_partitions=2, conf={"spark.sql.warehouse.dir": root + "/warehouse"})
lake = Lake(spark, root, "shared")
customers = read_landing(spark, landing).customer
merge_latest(lake, customers)
lake.append(customers, "as_json", fmt="json")
lake.replace(customers.withColumn("day", customers.birthday), "by_day", partition_by=("day",))
lake.replace(customers, "plain")
"""


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    subprocess.run([sys.executable, "-c", FIRST, root, data_dir("sf0.001")], check=True, timeout=300)
    return Lake(spark, root, "shared")


def test_tables_of_another_application_are_whole(spark, stored):
    customers = read_landing(spark, data_dir("sf0.001")).customer
    for name in ("as_json", "by_day", "plain"):
        assert stored.exists(name)
        assert rows(stored.table(name).select(*schemas.CUSTOMER_COLUMNS)) == rows(customers)
    assert not stored.exists("missing")


def test_small_merge_keeps_the_snapshot(spark, stored):
    customers = read_landing(spark, data_dir("sf0.001")).customer
    emails = customers.where("email is not null").select("email").distinct().count()
    merged = merge_latest(stored, customers.where("email is not null").limit(1))
    assert merged.select("email").distinct().count() == emails


def test_type_change_is_refused(spark, stored):
    with pytest.raises(SchemaChangeRefused):
        stored.append(stored.table("plain").withColumn("phone", F.lit(1)), "plain")


def test_identifier_column_is_refused_before_writing(spark, scratch_dir):
    lake = Lake(spark, scratch_dir, "refusing")
    with pytest.raises(CheckFailed):
        store_training_table(lake, spark.range(1).withColumn("Email", F.lit("made up")))
    assert not lake.exists("machine_learning_curated")


def test_streams_read_folders_of_part_files_and_later_files(spark, scratch_dir):
    customers = read_landing(spark, data_dir("sf0.001")).customer
    table = f"{scratch_dir}/customer_landing.parquet"
    customers.repartition(3).write.parquet(table)
    expected = customers.where("sharewithresearchasofdate is not null")
    assert rows(streams.stream_customer_trusted(spark, scratch_dir)) == rows(expected)
    customers.coalesce(1).write.mode("append").parquet(table)
    assert rows(streams.stream_customer_trusted(spark, scratch_dir)) == rows(expected.union(expected))


def test_products_beyond_64_bits_are_not_lost(spark):
    counts = spark.createDataFrame([(1, 5_000_000_000, 5_000_000_000), (2, 2, 3)], "instant long, a long, b long")
    product = counts.select("instant", audits.exact_product("a", "b").alias("pairs"))
    assert product.orderBy(F.desc("pairs")).first()["instant"] == 1
    assert int(product.agg(F.sum("pairs")).first()[0]) == 25 * 10**18 + 6
