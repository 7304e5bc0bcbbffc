"""Features of the time before a device reading. The hand-made readings are made up."""

from __future__ import annotations

import pytest

from consentlake import schemas
from consentlake.operators.zones import align_by_owner
from consentlake.operators import motion
from consentlake.plans import steps
from tests.conftest import data_dir, duck, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    same_rows(steps.step_feature_windows(spark, folder), duck(folder, steps.STEP_FEATURE_WINDOWS_SQL), float_digits=9)


def test_windows_reach_across_stretches_and_leave_out_their_first_instant(spark):
    start = 5 * motion.STRETCH
    device = spark.createDataFrame([(start, "s", 7), (start, "s", 7), (start - 1999, "s", 3), (start - 2000, "s", 100), (start - 5, "s", -1), (start + 1, "s", 50)],
                                   "sensorreadingtime long, serialnumber string, distancefromobject int")
    phone = spark.createDataFrame([("u", start, 3.0, 4.0, 0.0), ("u", start - 1999, 0.0, 0.0, 1.0), ("u", start - 2000, 9.0, 9.0, 9.0), ("u", start, None, 1.0, 1.0), ("v", start, 8.0, 8.0, 8.0)],
                                  "user string, timestamp long, x double, y double, z double")
    curated = spark.createDataFrame([("u", "s"), ("u", "s"), (None, "s"), ("v", None)], "email string, serialnumber string")
    found = motion.motion_windows(device.where(f"sensorreadingtime = {start}"), device, curated, phone).collect()
    assert [tuple(row) for row in found] == [("s", start, 3, 3, 3.0, 1.0, 5.0, 5.0)]


def test_a_shared_device_does_not_meet_all_its_records_twice(spark):
    device = spark.createDataFrame([], schemas.STEP_TRAINER)
    found = align_by_owner(device, spark.createDataFrame([], schemas.CUSTOMER), spark.createDataFrame([], schemas.ACCELEROMETER))
    join = found._jdf.queryExecution().analyzed().children().apply(0)
    assert join.nodeName() == "Join" and "Join" not in join.children().apply(0).toString()
