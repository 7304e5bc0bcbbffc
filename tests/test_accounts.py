"""Consent changes, device links, what an erasure leaves, and step detection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from consentlake.operators import steps
from consentlake.plans import accounts
from consentlake.plans.stores import erasure_residue
from consentlake.plans.steps import detect_steps
from consentlake.sinks.lake import Lake
from tests.conftest import data_dir, duck, rows, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (accounts.consent_changes, accounts.CONSENT_CHANGES_SQL),
    (accounts.repair_device_links, accounts.REPAIR_DEVICE_LINKS_SQL),
], ids=["consent", "devices"])
def test_account_jobs_equal_their_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    same_rows(job(spark, folder), duck(folder, sql))


def test_residue_is_found_in_any_table(spark, scratch_dir):
    # Accounts made up for the test.
    lake = Lake(spark, scratch_dir, "residue_test")
    lake.replace(spark.createDataFrame([("A@x ",), ("a@x",), ("b@x",), (None,)], "Email string"), "one")
    lake.replace(spark.createDataFrame([("a@x", 1)], "user string, n int"), "two")
    lake.replace(spark.range(2), "three")
    requests = spark.createDataFrame([(1, "a@X", 7), (2, "a@x", 5), (3, "c@x", 1)], "request_id long, email string, requested_at long")
    assert set(rows(erasure_residue(lake, requests))) == {("one", "a@x", 2, 5), ("two", "a@x", 1, 5)}


def _made_up_training(spark):
    """Rows of eight devices where near objects are steps; labels are made up."""
    made = spark.range(2000).select(
        F.col("id").alias("sensorreadingtime"), F.concat(F.lit("device"), F.col("id") % 8).alias("serialnumber"),
        F.when(F.col("id") % 97 != 0, F.pmod(F.hash("id"), F.lit(400))).alias("distancefromobject"),
        *[F.lit(0.5).alias(axis) for axis in "xyz"],
    )
    labels = made.where("sensorreadingtime % 3 > 0").select("serialnumber", "sensorreadingtime", (F.col("distancefromobject") < 150).alias("is_step"))
    return made, labels


def test_steps_are_told_on_devices_held_out_and_their_labels_change_nothing(spark, scratch_dir):
    made, labels = _made_up_training(spark)
    lake = Lake(spark, scratch_dir, "steps_test")
    scored = detect_steps(lake, made, labels).collect()
    assert len(scored) == 2000
    held = {row["serialnumber"] for row in scored if row["held_out"]}
    assert 1 <= len(held) <= 4
    assert lake.table("step_detection_quality").first()["ranked_right"] > 0.95
    flipped = labels.withColumn("is_step", F.col("is_step") != F.col("serialnumber").isin(*held))
    again = detect_steps(lake, made, flipped).collect()
    probability = lambda found: {row["sensorreadingtime"]: row["step_probability"] for row in found}
    assert probability(again) == probability(scored)


def test_labels_of_one_kind_train_nothing(spark, scratch_dir):
    made, labels = _made_up_training(spark)
    scored = detect_steps(Lake(spark, scratch_dir, "one_kind_test"), made, labels.where("is_step"))
    assert scored.where("step_probability is not null").isEmpty()


def test_disputed_and_undecided_labels_do_not_count(spark):
    # Labels made up for the test.
    labels = spark.createDataFrame([("a", 1, True), ("a", 1, False), ("a", 2, True), ("a", 2, None), ("a", 3, None)],
                                   "serialnumber string, sensorreadingtime long, is_step boolean")
    assert set(rows(steps.agreed_labels(labels))) == {("a", 2, True)}
