"""Alignment with a tolerance: reference SQL, and made-up readings at its edges."""

from __future__ import annotations

import pytest

from consentlake.operators.nearest import align_nearest
from consentlake.plans import zones as plans
from tests.conftest import data_dir, duck, rows, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_readings_equal_the_reference(spark, scale):
    found = plans.align_nearest_readings(spark, data_dir(scale))
    same_rows(found, duck(data_dir(scale), plans.ALIGN_NEAREST_READINGS_SQL))
    exact = found.where("offset_ms = 0").drop("offset_ms").distinct()
    assert rows(exact) == rows(plans.owner_scoped_alignment(spark, data_dir(scale)).distinct())


def test_ties_edges_and_repeats(spark):
    device = spark.createDataFrame(
        [(0, "s", 1), (0, "s", 1), (1000, "s", 2), (-3000, "s", 3), (9000, "s", 4), (None, "s", 5), (0, None, 6), (0, "t", 7)],
        "sensorreadingtime long, serialnumber string, distancefromobject int",
    )
    curated = spark.createDataFrame([("s", "a"), ("s", "a"), ("s", "b"), (None, "a"), ("t", None)], "serialnumber string, email string")
    at = lambda user, instant, x: (user, instant, x, None, 0.0)
    phone = spark.createDataFrame(
        [at("a", -499, 1.0), at("b", 499, 2.0), at("a", 1500, 3.0), at("b", 1500, 3.0), at("b", 1500, 4.0), at("a", -3501, 5.0), at("c", 9000, 6.0), at("a", None, 7.0)],
        "user string, timestamp long, x double, y double, z double",
    )
    found = sorted((row.distancefromobject, row.x, row.offset_ms) for row in align_nearest(device, curated, phone).collect())
    assert found == [(1, 1.0, -499), (1, 1.0, -499), (2, 3.0, 500), (2, 4.0, 500)]
