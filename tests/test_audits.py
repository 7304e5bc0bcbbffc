"""Audits and checks against the reference SQL, plus checks without SQL."""

from __future__ import annotations

import os

import pytest

from consentlake.operators.checks import CheckFailed
from consentlake.plans import audits as plans
from consentlake.plans import zones as zone_plans
from consentlake.plans.zones import run_jobs
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import read_landing
from tests.conftest import data_dir, duck, rows, same_rows

CASES = [
    ("audit_pre_consent", plans.audit_pre_consent, plans.AUDIT_PRE_CONSENT_SQL),
    ("audit_inactive_customers", plans.audit_inactive_customers, plans.AUDIT_INACTIVE_CUSTOMERS_SQL),
    ("audit_gate_loss", plans.audit_gate_loss, plans.AUDIT_GATE_LOSS_SQL),
    ("audit_reused_serials", plans.audit_reused_serials, plans.AUDIT_REUSED_SERIALS_SQL),
    ("audit_join_fanout", plans.audit_join_fanout, plans.AUDIT_JOIN_FANOUT_SQL),
    ("audit_bad_birthdays", plans.audit_bad_birthdays, plans.AUDIT_BAD_BIRTHDAYS_SQL),
    ("readings_at_consent", plans.readings_at_consent, plans.READINGS_AT_CONSENT_SQL),
    ("audit_repeated_emails", plans.audit_repeated_emails, plans.AUDIT_REPEATED_EMAILS_SQL),
    ("audit_case_mismatched_users", plans.audit_case_mismatched_users, plans.AUDIT_CASE_MISMATCHED_USERS_SQL),
    ("audit_orphan_readings", plans.audit_orphan_readings, plans.AUDIT_ORPHAN_READINGS_SQL),
    ("audit_unknown_serials", plans.audit_unknown_serials, plans.AUDIT_UNKNOWN_SERIALS_SQL),
    ("duplicate_readings_report", plans.duplicate_readings_report, plans.DUPLICATE_READINGS_REPORT_SQL),
    ("audit_device_pre_consent", plans.audit_device_pre_consent, plans.AUDIT_DEVICE_PRE_CONSENT_SQL),
    ("audit_cross_owner_pairs", plans.audit_cross_owner_pairs, plans.AUDIT_CROSS_OWNER_PAIRS_SQL),
    ("pseudonymity_audit", plans.pseudonymity_audit, plans.PSEUDONYMITY_AUDIT_SQL),
    ("alignment_hot_instants", plans.alignment_hot_instants, plans.ALIGNMENT_HOT_INSTANTS_SQL),
    ("consent_coverage_per_customer", plans.consent_coverage_per_customer,
     plans.CONSENT_COVERAGE_PER_CUSTOMER_SQL),
    ("training_rows_per_device", plans.training_rows_per_device, plans.TRAINING_ROWS_PER_DEVICE_SQL),
    ("audit_null_keys", plans.audit_null_keys, plans.AUDIT_NULL_KEYS_SQL),
    ("rule_drop_report", plans.rule_drop_report, plans.RULE_DROP_REPORT_SQL),
    ("table_row_counts", plans.table_row_counts, plans.TABLE_ROW_COUNTS_SQL),
    ("missing_consent_count", plans.missing_consent_count, plans.MISSING_CONSENT_COUNT_SQL),
    ("customers_without_consent", plans.customers_without_consent, plans.CUSTOMERS_WITHOUT_CONSENT_SQL),
    ("consenting_emails", plans.consenting_emails, plans.CONSENTING_EMAILS_SQL),
    ("consent_not_null_check", plans.consent_not_null_check, plans.CONSENT_NOT_NULL_CHECK_SQL),
    ("audit_withdrawn_consent", plans.audit_withdrawn_consent, plans.AUDIT_WITHDRAWN_CONSENT_SQL),
    ("alignment_coverage_per_device", plans.alignment_coverage_per_device,
     plans.ALIGNMENT_COVERAGE_PER_DEVICE_SQL),
    ("audit_readings_before_registration", plans.audit_readings_before_registration,
     plans.AUDIT_READINGS_BEFORE_REGISTRATION_SQL),
    ("consent_cutoff_drop_reasons", plans.consent_cutoff_drop_reasons, plans.CONSENT_CUTOFF_DROP_REASONS_SQL),
    ("device_gate_drop_reasons", plans.device_gate_drop_reasons, plans.DEVICE_GATE_DROP_REASONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    same_rows(query(spark, folder), duck(folder, sql), float_digits=9)


def test_estimate_is_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = zone_plans.machine_learning_curated(spark, folder).count()
    estimate = plans.estimate_alignment_rows(spark, folder).first()["estimated_rows"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_row_count_contract_reports_every_table_then_fails(spark, scratch_dir):
    feeds = read_landing(spark, data_dir("sf0.001"))
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), "row_counts")
    run_jobs(lake, feeds)
    report = plans.stored_row_counts(lake, feeds).collect()
    assert {r["status"] for r in report} == {"PASS"} and len(report) == 8
    with pytest.raises(CheckFailed) as failure:
        plans.stored_row_counts(lake, feeds, expected={r["table_name"]: r["expected"] + (r["table_name"] == "customer_trusted") for r in report})
    assert "customer_landing" in str(failure.value) and "FAIL" in str(failure.value)

    lake.put_part(lake.table("customers_curated"), "customers_curated", 1)  # its rows twice
    with pytest.raises(CheckFailed, match="customers_curated"):
        plans.stored_row_counts(lake, feeds)


def test_forbidden_columns_lists_identifiers_and_not_the_training_table(spark):
    got = rows(plans.forbidden_columns(spark, data_dir("sf0.001")))
    assert set(got) == {
        ("customer_landing", "email"), ("customer_trusted", "email"), ("customers_curated", "email"),
        ("accelerometer_landing", "user"), ("accelerometer_trusted", "user"),
    }


def test_preview_is_a_bounded_subset(spark):
    folder = data_dir("odd")
    preview = rows(plans.preview_rows(spark, folder))
    full = rows(plans.customers_without_consent(spark, folder).unionByName(
        zone_plans.build_zones(plans.read_landing(spark, folder)).customer_trusted))
    assert sum(preview.values()) == min(10, sum(full.values()))
    assert all(full[r] >= n for r, n in preview.items())


def test_reasons_agree_with_the_jobs(spark):
    folder = data_dir("odd")
    reasons = dict(rows(plans.consent_cutoff_drop_reasons(spark, folder)).keys())
    semi = zone_plans.consent_gate_semi(spark, folder).count()
    assert reasons.get("kept", 0) == semi
    device = dict(rows(plans.device_gate_drop_reasons(spark, folder)).keys())
    assert device.get("kept", 0) == zone_plans.device_gate_semi(spark, folder).count()


def test_audits_over_stored_zones_equal_composed(spark):
    folder = data_dir("sf0.001")
    zone_plans.machine_learning_curated(spark, folder)
    composed = {name: rows(fn(spark, folder), float_digits=9) for name, fn, _ in CASES[:20]}
    spark.conf.set(plans.ZONES_CONF, "stored")
    try:
        stored = {name: rows(fn(spark, folder), float_digits=9) for name, fn, _ in CASES[:20]}
    finally:
        spark.conf.unset(plans.ZONES_CONF)
    assert stored == composed
