"""Zone jobs against the reference SQL, and the laws that tie them together."""

from __future__ import annotations

import pytest

from consentlake.plans import zones as plans
from tests.conftest import data_dir, duck, rows, same_rows

CASES = [
    ("customer_trusted", plans.customer_trusted, plans.CUSTOMER_TRUSTED_SQL),
    ("accelerometer_trusted", plans.accelerometer_trusted, plans.ACCELEROMETER_TRUSTED_SQL),
    ("customers_curated", plans.customers_curated, plans.CUSTOMERS_CURATED_SQL),
    ("step_trainer_trusted", plans.step_trainer_trusted, plans.STEP_TRAINER_TRUSTED_SQL),
    ("machine_learning_curated", plans.machine_learning_curated, plans.MACHINE_LEARNING_CURATED_SQL),
    ("consent_gate_semi", plans.consent_gate_semi, plans.CONSENT_GATE_SEMI_SQL),
    ("device_gate_semi", plans.device_gate_semi, plans.DEVICE_GATE_SEMI_SQL),
    ("accelerometer_trusted_no_cutoff", plans.accelerometer_trusted_no_cutoff,
     plans.ACCELEROMETER_TRUSTED_NO_CUTOFF_SQL),
    ("customers_curated_no_cutoff", plans.customers_curated_no_cutoff, plans.CUSTOMERS_CURATED_NO_CUTOFF_SQL),
    ("step_trainer_trusted_no_cutoff", plans.step_trainer_trusted_no_cutoff,
     plans.STEP_TRAINER_TRUSTED_NO_CUTOFF_SQL),
    ("machine_learning_curated_no_cutoff", plans.machine_learning_curated_no_cutoff,
     plans.MACHINE_LEARNING_CURATED_NO_CUTOFF_SQL),
    ("step_trainer_trusted_by_trusted_gate", plans.step_trainer_trusted_by_trusted_gate,
     plans.STEP_TRAINER_TRUSTED_BY_TRUSTED_GATE_SQL),
    ("machine_learning_curated_by_trusted_gate", plans.machine_learning_curated_by_trusted_gate,
     plans.MACHINE_LEARNING_CURATED_BY_TRUSTED_GATE_SQL),
    ("owner_scoped_alignment", plans.owner_scoped_alignment, plans.OWNER_SCOPED_ALIGNMENT_SQL),
    ("device_consent_cutoff", plans.device_consent_cutoff, plans.DEVICE_CONSENT_CUTOFF_SQL),
    ("machine_learning_curated_sql", plans.machine_learning_curated_sql, plans.MACHINE_LEARNING_CURATED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    same_rows(query(spark, folder), duck(folder, sql))


def test_semi_forms_hold_the_same_distinct_rows(spark):
    folder = data_dir("sf0.01")
    inner, semi = rows(plans.accelerometer_trusted(spark, folder)), rows(plans.consent_gate_semi(spark, folder))
    assert set(inner) == set(semi) and sum(semi.values()) <= sum(inner.values())
    inner, semi = rows(plans.step_trainer_trusted(spark, folder)), rows(plans.device_gate_semi(spark, folder))
    assert set(inner) == set(semi) and sum(semi.values()) <= sum(inner.values())


def test_rerun_replaces_instead_of_appending(spark):
    folder = data_dir("sf0.001")
    first = plans.customer_trusted(spark, folder).count()
    assert plans.customer_trusted(spark, folder).count() == first


def test_stored_zones_equal_the_composed_ones(spark):
    from consentlake.sinks.lake import Lake
    from consentlake.sources.landing import read_landing

    folder = data_dir("sf0.001")
    plans.machine_learning_curated(spark, folder)
    stored = plans.stored_zones(Lake.for_source(spark, folder))
    composed = plans.build_zones(read_landing(spark, folder))
    for name in plans.JOB_ORDER:
        assert rows(getattr(stored, name)) == rows(getattr(composed, name)), name
