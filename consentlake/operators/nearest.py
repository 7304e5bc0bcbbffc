"""Sensor alignment with a tolerance, for clocks that are a little apart and for lost readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_nearest(device: DataFrame, curated: DataFrame, phone: DataFrame, tolerance: int = 500) -> DataFrame:
    """Pair each device reading with its owners' phone readings at the nearest instant.

    The instant is at most ``tolerance`` milliseconds away; of two equally near, the earlier
    counts. Each device row, repeats included, gives one row per distinct (x, y, z) at that
    instant, with ``offset_ms``, the instant minus its own. NULL keys never match.

    Instants meet in time buckets as wide as the tolerance: a reading is compared with its own
    bucket and both neighbours. So the work stays spread over the instants of a busy device,
    and at most three buckets of distinct instants are compared for each reading.
    """
    owners = curated.select(F.col("serialnumber").alias("serial"), "email").where("serial is not null and email is not null").distinct()
    moved = (
        phone.where(F.col("timestamp").isNotNull()).join(owners, phone["user"] == owners["email"])
        .select("serial", F.col("timestamp").alias("instant"), "x", "y", "z").distinct()
    )
    bucket = lambda instant: F.expr(f"{instant} div {tolerance}")
    offered = moved.select("serial", "instant").distinct().withColumn("bucket", bucket("instant"))
    asked = (
        device.select(F.col("serialnumber").alias("serial"), F.col("sensorreadingtime").alias("own")).where("serial is not null and own is not null").distinct()
        .withColumn("bucket", F.explode(F.array(*[bucket("own") + step for step in (-1, 0, 1)])))
    )
    apart = F.abs(F.col("instant") - F.col("own"))
    nearest = (
        asked.join(offered, ["serial", "bucket"]).where(apart <= tolerance)
        .groupBy("serial", "own").agg(F.min(F.struct(apart.alias("apart"), "instant"))["instant"].alias("instant"))
    )
    matched = device.join(nearest, (device["serialnumber"] == nearest["serial"]) & (device["sensorreadingtime"] == nearest["own"]))
    return matched.select(*[device[name] for name in ("sensorreadingtime", "serialnumber", "distancefromobject")], "serial", "own", "instant").join(
        moved, ["serial", "instant"]
    ).select("sensorreadingtime", "serialnumber", "distancefromobject", "x", "y", "z", (F.col("instant") - F.col("own")).alias("offset_ms"))
