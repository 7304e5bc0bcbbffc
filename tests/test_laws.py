"""Laws that tie the jobs together, checked on the tables with nulls and repeats."""

from __future__ import annotations

from consentlake.operators import erasure
from consentlake.operators import zones as z
from consentlake.plans import audits, zones
from consentlake.sources.landing import read_landing, read_table
from tests.conftest import data_dir, rows


def _setup(spark):
    folder = data_dir("odd")
    feeds = read_landing(spark, folder)
    return folder, feeds, zones.build_zones(feeds)


def test_consent_splits_the_landing_customers(spark):
    folder, feeds, built = _setup(spark)
    split = rows(built.customer_trusted) + rows(audits.customers_without_consent(spark, folder))
    assert split == rows(feeds.customer)
    missing = audits.missing_consent_count(spark, folder).first()["missing_consent"]
    assert missing + built.customer_trusted.count() == feeds.customer.count()


def test_cutoff_splits_the_baseline_pairs(spark):
    folder, feeds, built = _setup(spark)
    kept = rows(built.accelerometer_trusted)
    dropped = rows(audits.audit_pre_consent(spark, folder).drop("consent_at"))
    baseline = rows(zones.build_zones(feeds, cutoff=False).accelerometer_trusted.where("timestamp IS NOT NULL"))
    assert kept + dropped == baseline


def test_device_cutoff_splits_the_device_gate(spark):
    folder, _, built = _setup(spark)
    after = rows(zones.device_consent_cutoff(spark, folder))
    before = rows(audits.audit_device_pre_consent(spark, folder).drop("consent_at"))
    assert after + before == rows(built.step_trainer_trusted.where("sensorreadingtime IS NOT NULL"))


def test_curated_and_inactive_partition_the_distinct_trusted_records(spark):
    folder, _, built = _setup(spark)
    curated, inactive = rows(built.customers_curated), rows(audits.audit_inactive_customers(spark, folder))
    assert not set(curated) & set(inactive)
    assert set(curated) | set(inactive) == set(rows(built.customer_trusted))
    assert all(v == 1 for v in (curated + inactive).values())


def test_fanout_prediction_equals_the_join(spark):
    folder, _, built = _setup(spark)
    fan = audits.audit_join_fanout(spark, folder).first()
    assert fan["output_rows"] == built.machine_learning_curated.count()
    assert fan["left_rows"] == built.step_trainer_trusted.count()
    assert fan["right_rows"] == built.accelerometer_trusted.count()


def test_owner_scoped_rows_are_training_rows(spark):
    folder, _, built = _setup(spark)
    assert set(rows(zones.owner_scoped_alignment(spark, folder))) <= set(rows(built.machine_learning_curated))


def test_boundary_pairs_are_kept(spark):
    folder, feeds, built = _setup(spark)
    at = feeds.accelerometer.join(
        built.customer_trusted.select("email", z.CONSENT),
        (feeds.accelerometer["user"] == built.customer_trusted["email"])
        & (feeds.accelerometer["timestamp"] == built.customer_trusted[z.CONSENT]),
    ).select(*[feeds.accelerometer[c] for c in feeds.accelerometer.columns])
    assert set(rows(at)) <= set(rows(built.accelerometer_trusted))
    pairs = audits.readings_at_consent(spark, folder).first()["pairs"]
    assert pairs == at.count()


def test_erasure_is_idempotent(spark):
    folder = data_dir("odd")
    customers = read_landing(spark, folder).customer
    once = rows(customers)
    requests = read_table(spark, folder, "erasure_requests")
    first = erasure.erase(customers, requests)
    second = erasure.erase(first, requests)
    assert rows(first) == rows(second)
    assert sum(rows(first).values()) <= sum(once.values())
