"""JSON-lines folders read recursively, and the SQL forms of the zone rules."""

from __future__ import annotations

import os

from consentlake.operators import zones
from consentlake.operators.sql import zone_tables_sql
from consentlake.plans import zones as plans
from consentlake.sources import json_files
from consentlake.sources.landing import read_landing
from tests.conftest import data_dir, rows


def test_nested_files_are_read_and_keys_match_in_any_case(spark, scratch_dir):
    # Made-up feed lines: mixed key case, a malformed line and a blank one.
    top = os.path.join(scratch_dir, "customer")
    nested = os.path.join(top, "2024", "03", "01", "replay")
    os.makedirs(nested)
    with open(os.path.join(top, "a.json"), "w") as f:
        f.write('{"customerName":"A","email":"a@x","shareWithResearchAsOfDate":5}\n{broken\n\n')
    with open(os.path.join(nested, "b.json"), "w") as f:
        f.write('{"CUSTOMERNAME":"B","Email":"b@x","sharewithresearchasofdate":"6","serialNumber":"S"}\n')
    typed, rejected = json_files.read_feed(spark, top, "customer")
    got = {(r["customername"], r["email"], r["serialnumber"], r["sharewithresearchasofdate"]) for r in typed.collect()}
    assert got == {("A", "a@x", None, 5), ("B", "b@x", "S", 6)}
    assert [r["value"] for r in rejected.collect()] == ["{broken"]
    assert typed.columns == plans.build_zones(read_landing(spark, data_dir("sf0.001"))).customer_trusted.columns


def test_sql_forms_equal_dataframe_forms(spark):
    folder = data_dir("odd")
    feeds = read_landing(spark, folder)
    zones = plans.build_zones(feeds)
    by_sql = zone_tables_sql(spark, feeds.customer, feeds.accelerometer, feeds.step_trainer)
    for name, df in by_sql.items():
        assert rows(df) == rows(getattr(zones, name)), name


def test_declared_feed_folder_is_typed_and_repeatable(spark, scratch_dir):
    # Made-up phone readings in nested folders, one malformed line.
    top = os.path.join(scratch_dir, "accelerometer")
    os.makedirs(os.path.join(top, "2024", "03", "02"))
    with open(os.path.join(top, "a.json"), "w") as f:
        f.write('{"user":"a@x","timestamp":10,"x":0.5,"y":-1,"z":"2.5"}\n[1]\n')
    with open(os.path.join(top, "2024", "03", "02", "b.json"), "w") as f:
        f.write('{"User":"b@x","TIMESTAMP":"11","X":null}\n')
    view = json_files.declare_feed_folder(spark, "feed_folder_test", "accelerometer", top)
    assert json_files.declare_feed_folder(spark, "feed_folder_test", "accelerometer", top) == view
    got = {tuple(r) for r in spark.table(view).collect()}
    assert got == {("a@x", 10, 0.5, -1.0, 2.5), ("b@x", 11, None, None, None)}
    assert spark.table(view).columns == ["user", "timestamp", "x", "y", "z"]


def test_a_feed_of_json_lines_is_not_broadcast_as_if_it_were_small(spark, scratch_dir):
    # Made-up device readings, about twenty times as large as what may be broadcast.
    top = os.path.join(scratch_dir, "step_trainer")
    spark.range(3000).selectExpr("id AS sensorReadingTime", "concat('serial-', id) AS serialNumber", "1 AS distanceFromObject").write.json(top)
    view = json_files.declare_feed_folder(spark, "feed_size_test", "step_trainer", top)
    customers = spark.range(1_000_000).selectExpr("concat('serial-', id) AS serialnumber")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        for readings in (json_files.read_feed(spark, top, "step_trainer")[0], spark.table(view)):
            plan = zones.device_gate(readings, customers)._jdf.queryExecution().executedPlan().toString()
            assert "Broadcast" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
