"""Stored jobs: sinks, the full run, erasure and the latest-record snapshot."""

from __future__ import annotations

import glob
import os

import pytest

from consentlake.operators import snapshot
from consentlake.plans import stores as plans
from consentlake.plans import zones as zone_plans
from consentlake.sinks.lake import Lake, SchemaChangeRefused
from consentlake.sources.landing import read_landing, read_table
from tests.conftest import data_dir, duck, rows, same_rows

CASES = [
    ("landing_to_training_run", plans.landing_to_training_run, plans.LANDING_TO_TRAINING_RUN_SQL),
    ("sink_json_append", plans.sink_json_append, plans.SINK_JSON_APPEND_SQL),
    ("sink_schema_update", plans.sink_schema_update, plans.SINK_SCHEMA_UPDATE_SQL),
    ("sink_partitioned", plans.sink_partitioned, plans.SINK_PARTITIONED_SQL),
    ("sink_replace", plans.sink_replace, plans.SINK_REPLACE_SQL),
    ("erase_customers", plans.erase_customers, plans.ERASE_CUSTOMERS_SQL),
    ("erase_all_zones", plans.erase_all_zones, plans.ERASE_ALL_ZONES_SQL),
    ("latest_customer_per_email", plans.latest_customer_per_email, plans.LATEST_CUSTOMER_PER_EMAIL_SQL),
    ("erasure_audit_trail", plans.erasure_audit_trail, plans.ERASURE_AUDIT_TRAIL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    same_rows(query(spark, folder), duck(folder, sql))


def test_types_survive_the_json_round_trip(spark):
    df = plans.sink_json_append(spark, data_dir("sf0.001"))
    assert dict(df.dtypes)["registrationdate"] == "bigint"
    files = glob.glob(os.path.join(Lake.for_source(spark, data_dir("sf0.001")).location("customer_trusted_json"),
                                   "*.json.snappy"))
    assert files


def test_schema_update_refuses_a_type_change(spark):
    lake = Lake.for_source(spark, data_dir("sf0.001"))
    plans.sink_schema_update(spark, data_dir("sf0.001"))
    before = rows(lake.table("customer_trusted_evolving"))
    stored = lake.table("customer_trusted_evolving")
    bad = stored.withColumn("phone", stored["registrationdate"])
    with pytest.raises(SchemaChangeRefused):
        lake.append(bad, "customer_trusted_evolving")
    assert rows(lake.table("customer_trusted_evolving")) == before


def test_partitioned_read_touches_one_day(spark):
    folder = data_dir("sf0.001")
    df = plans.sink_partitioned(spark, folder)
    day = df.where("reading_day IS NOT NULL").first()["reading_day"]
    one_day = df.where(df["reading_day"] == day)
    assert all(f"reading_day={day}" in path for path in one_day.inputFiles())
    assert len(df.inputFiles()) > len(one_day.inputFiles())


def test_resumed_run_skips_stored_tables(spark):
    folder = data_dir("sf0.001")
    lake = Lake.for_source(spark, folder)
    plans.run_landing_to_training(lake, folder, run_id="resume-test")
    files = {name: sorted(lake.table(name).inputFiles()) for name in zone_plans.JOB_ORDER}
    plans.run_landing_to_training(lake, folder, run_id="resume-test")
    assert {name: sorted(lake.table(name).inputFiles()) for name in zone_plans.JOB_ORDER} == files


def test_stopped_erasure_completes_with_the_same_report(spark):
    folder = data_dir("sf0.01")
    lake = Lake.for_source(spark, folder)
    zone_plans.run_jobs(lake, read_landing(spark, folder), upto="customers_curated")
    requests = read_table(spark, folder, "erasure_requests")
    expected = rows(plans.erase_all_zones(spark, folder))
    zone_plans.run_jobs(lake, read_landing(spark, folder), upto="customers_curated")
    # Stop after the first table: simulate by erasing only that table under the same run id.
    plans.erase_everywhere(lake, requests, "stop-test", tables=plans.ERASABLE[:1])
    report = plans.erase_everywhere(lake, requests, "stop-test")
    assert rows(report) == expected
    remaining = rows(plans.erase_everywhere(lake, requests, "another-run"))
    assert all(r[2] == 0 for r in remaining)


def test_snapshot_merge_is_order_free(spark):
    folder = data_dir("odd")
    lake = Lake.for_source(spark, folder, suffix="_snapshot_test")
    customers = read_landing(spark, folder).customer
    halves = customers.randomSplit([0.5, 0.5], seed=7)
    spark.sql(f"DROP TABLE IF EXISTS {lake.qualified('customer_latest')}")
    lake.replace(snapshot.with_bucket(customers.limit(0), 64), "customer_latest", partition_by=(snapshot.BUCKET,))
    plans.merge_latest(lake, halves[1])
    plans.merge_latest(lake, halves[0])
    merged = rows(plans.merge_latest(lake, halves[1]))
    same_rows(lake.table("customer_latest").select(*customers.columns), list(merged.elements()))
    assert merged == rows(snapshot.latest_per_email(customers))


def test_append_to_a_partitioned_table(spark, scratch_dir):
    # Made-up device rows on two days.
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), "partitioned_append_test")
    rows_in = spark.createDataFrame(
        [(1, "S", 5, "1970-01-01"), (86_400_001, "T", -1, "1970-01-02")],
        "sensorreadingtime bigint, serialnumber string, distancefromobject int, reading_day string",
    )
    lake.append(rows_in, "by_day", partition_by=("reading_day",))
    lake.append(rows_in, "by_day", partition_by=("reading_day",))
    got = rows(lake.table("by_day").select(*rows_in.columns))
    assert got == rows(rows_in.unionByName(rows_in))
    one_day = lake.table("by_day").where("reading_day = '1970-01-02'")
    assert all("reading_day=1970-01-02" in f for f in one_day.inputFiles())
