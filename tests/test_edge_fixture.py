"""A hand-built fixture of boundary cases with exact expected rows.

All rows are made up for the test: consent at, before and after readings, a
zero consent, an absent and an explicit NULL consent, a shared instant, a
user in another case, NULL keys, and (in the second variant) a repeated
customer email with a later consent.
"""

from __future__ import annotations

from collections import Counter

import pytest

from consentlake import schemas
from consentlake.operators import audits as a
from consentlake.operators import zones as z
from consentlake.plans.zones import build_zones
from consentlake.sources.landing import LandingFeeds

CUSTOMERS = [("a@x", "S1", 100), ("b@x", "S2", None), ("c@x", "S3", 500), ("d@x", "S4", 100),
             ("e@x", "S5", 0), ("f@x", "S6", None)]
READINGS = [("a@x", 99), ("a@x", 100), ("a@x", 200), ("a@x", 200), ("b@x", 200), ("c@x", 200), ("d@x", 200),
            ("d@x", 300), ("A@x", 200), (None, 200), ("d@x", None)]
DEVICE = [(99, "S1"), (100, "S1"), (200, "S1"), (200, "S2"), (200, "S3"), (250, "S4"), (300, "S4"), (200, "S9"),
          (200, None)]
DUPLICATE = ("a@x", "S1", 150)


def feeds(spark, duplicate: bool) -> LandingFeeds:
    cust = CUSTOMERS + ([DUPLICATE] if duplicate else [])
    customer = spark.createDataFrame(
        [("n", e, "p", "2000-01-01", s, 1, 2, c, None, None) for e, s, c in cust], schemas.CUSTOMER)
    accelerometer = spark.createDataFrame([(u, t, 1.0, 2.0, 3.0) for u, t in READINGS], schemas.ACCELEROMETER)
    device = spark.createDataFrame([(t, s, 7) for t, s in DEVICE], schemas.STEP_TRAINER)
    return LandingFeeds(customer, accelerometer, device)


def n(df) -> int:
    return df.count()


def keys(df, *cols) -> Counter:
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("duplicate", [False, True], ids=["edge", "edge+duplicate"])
def test_counts(spark, duplicate):
    f = feeds(spark, duplicate)
    zones, base, loose = build_zones(f), build_zones(f, cutoff=False), build_zones(f, gate="trusted")
    expected = {
        False: [4, 5, 2, 5, 5, 5, 5, 8, 3, 6, 11, 6, 8, 2, 2, 1, 1],
        True: [5, 7, 3, 8, 13, 5, 5, 12, 4, 9, 27, 9, 18, 4, 2, 1, 1],
    }[duplicate]
    got = [
        n(zones.customer_trusted), n(zones.accelerometer_trusted), n(zones.customers_curated),
        n(zones.step_trainer_trusted), n(zones.machine_learning_curated),
        n(z.consent_gate_semi(f.accelerometer, zones.customer_trusted)),
        n(z.device_gate_semi(f.step_trainer, zones.customers_curated)),
        n(base.accelerometer_trusted), n(base.customers_curated), n(base.step_trainer_trusted),
        n(base.machine_learning_curated), n(loose.step_trainer_trusted), n(loose.machine_learning_curated),
        n(z.pre_consent_readings(f.accelerometer, zones.customer_trusted)),
        n(z.inactive_customers(zones.customer_trusted, zones.accelerometer_trusted)),
        n(a.gate_loss(f.step_trainer, zones.customer_trusted, zones.customers_curated, zones.accelerometer_trusted)),
        a.readings_at_consent(f.accelerometer, zones.customer_trusted).first()["readings"],
    ]
    assert got == expected


def test_rows(spark):
    f = feeds(spark, duplicate=False)
    zones = build_zones(f)
    assert set(keys(zones.customer_trusted, "email")) == {("a@x",), ("c@x",), ("d@x",), ("e@x",)}
    assert keys(zones.accelerometer_trusted, "user", "timestamp") == Counter(
        {("a@x", 100): 1, ("a@x", 200): 2, ("d@x", 200): 1, ("d@x", 300): 1})
    assert keys(zones.customers_curated, "email") == Counter({("a@x",): 1, ("d@x",): 1})
    assert keys(zones.step_trainer_trusted, "sensorreadingtime", "serialnumber") == Counter(
        {(99, "S1"): 1, (100, "S1"): 1, (200, "S1"): 1, (250, "S4"): 1, (300, "S4"): 1})
    assert keys(zones.machine_learning_curated, "sensorreadingtime", "serialnumber") == Counter(
        {(100, "S1"): 1, (300, "S4"): 1, (200, "S1"): 3})


def test_a_serial_on_several_records_of_one_email_is_not_reused(spark):
    assert n(a.reused_serials(feeds(spark, duplicate=True).customer)) == 0


def test_mean_distance_is_null_when_every_distance_is(spark):
    device = spark.createDataFrame([(1, "S", None), (1, "S", None), (2, "T", 4)], schemas.STEP_TRAINER)
    phone = spark.createDataFrame([("u", 1, 0.0, 0.0, 0.0), ("u", 2, 0.0, 0.0, 0.0)], schemas.ACCELEROMETER)
    got = {r["serialnumber"]: (r["rows"], r["mean_distance"]) for r in a.training_rows_per_device(device, phone).collect()}
    assert got == {"S": (2, None), "T": (1, 4.0)}
