"""Physical-plan properties: pushdown, no Python, no cartesian products, and
run-time splitting of a hot key."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from consentlake.operators import zones as z
from consentlake.plans import zones as plans
from consentlake.plans.stores import landing_to_training_run
from consentlake.schemas import FEEDS
from consentlake.sources.landing import read_landing
from tests.conftest import data_dir


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["customer_trusted", "accelerometer_trusted", "customers_curated",
                                 "step_trainer_trusted", "machine_learning_curated"])
def test_zone_plans_stay_in_the_jvm_without_cartesian_products(spark, job):
    zones = plans.build_zones(read_landing(spark, data_dir("sf0.001")))
    text = plan_text(getattr(zones, job))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_filters_and_columns_reach_the_scan(spark):
    zones = plans.build_zones(read_landing(spark, data_dir("sf0.001")))
    text = plan_text(zones.accelerometer_trusted)
    assert "PushedFilters: [IsNotNull(sharewithresearchasofdate), IsNotNull(email)]" in text
    assert "ReadSchema: struct<email:string,sharewithresearchasofdate:bigint>" in text


def test_hot_account_is_split_across_tasks(spark):
    # Made-up readings: one account holds a third of all rows.
    n = 300_000
    readings = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot@x")).otherwise(F.concat(F.lit("u"), (F.col("id") % 5000).cast("string"), F.lit("@x"))).alias("user"),
        (F.col("id") * 7).alias("timestamp"),
        F.lit(0.5).alias("x"), F.lit(0.1).alias("y"), F.lit(-1.0).alias("z"),
    ).repartition(16)
    customers = spark.range(5000).select(
        F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@x")).alias("email"),
        F.lit(0).cast("bigint").alias("sharewithresearchasofdate"),
    ).unionByName(spark.createDataFrame([("hot@x", 0)], "email string, sharewithresearchasofdate bigint"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = z.consent_gate(readings, customers)
        text = final_plan(out)
        assert "SortMergeJoin" in text and "skew=true" in text.replace(" ", "")
        assert out.count() == n
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_instant_of_the_alignment_is_split(spark):
    # Made-up readings: a third of the phone rows share one instant with ten device rows.
    n = 240_000
    phone = spark.range(n).select(
        F.lit("u@x").alias("user"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).cast("bigint").alias("timestamp"),
        (F.col("id") / 7).alias("x"), F.lit(0.1).alias("y"), F.lit(-1.0).alias("z"),
    ).repartition(16)
    device = spark.range(20_000).select(
        F.when(F.col("id") < 10, F.lit(0)).otherwise(F.col("id") * 3 + 1).cast("bigint").alias("sensorreadingtime"),
        F.lit("S").alias("serialnumber"), F.lit(7).alias("distancefromobject"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = z.align_on_time(device, phone)
        text = final_plan(out)
        assert "skew=true" in text.replace(" ", "")
        hot = phone.where("timestamp = 0").count()
        expected = 10 * hot + phone.where("timestamp % 3 = 1 AND timestamp BETWEEN 31 AND 59998").count()
        assert out.count() == expected
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _all_jobs():
    from consentlake.cli import jobs

    return sorted(jobs().items())


@pytest.mark.parametrize("name,job", _all_jobs(), ids=[n for n, _ in _all_jobs()])
def test_no_job_plans_a_cross_join_or_python(spark, name, job):
    landing = data_dir("sf0.001")
    if name == "training_run_from_feeds":
        landing = _json_feeds(spark, landing)
    if name == "refresh_from_landing":
        landing_to_training_run(spark, landing)
    df = job(spark, landing)
    text = plan_text(df)
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in text, (name, forbidden)


def _json_feeds(spark, landing: str) -> str:
    folder = tempfile.mkdtemp(prefix="consentlake-feeds-")
    feeds = read_landing(spark, landing)
    for feed in FEEDS:
        getattr(feeds, feed).write.json(f"{folder}/{feed}")
    return folder
