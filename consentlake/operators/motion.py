"""Features of the short time before each device reading, for detectors that learn from motion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Milliseconds of a busy device's readings that one task looks at together.
STRETCH = 3_600_000


def motion_windows(anchors: DataFrame, device: DataFrame, curated: DataFrame, phone: DataFrame, span: int = 2000) -> DataFrame:
    """Describe the ``span`` milliseconds up to each distinct (serialnumber, sensorreadingtime).

    Counts the distinct phone readings of the device's owners and the distinct device readings,
    with the magnitudes of the former and the mean distance of the latter. Readings with a NULL
    axis have no magnitude; a NULL distance, or -1 (out of range), is none. Later readings
    never change a row.

    Both kinds of readings and the anchors lie on one line of time per device, over which a
    frame slides, so nothing is joined by range. The line is cut into stretches, each led by a copy of
    the readings just before it, so a busy device is spread over many tasks.
    """
    owners = curated.select("serialnumber", F.col("email").alias("user")).dropna().distinct()
    size = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    distance = F.when(F.col("distancefromobject") != -1, F.col("distancefromobject"))
    column = lambda kind, name, value: value.cast(kind).alias(name)
    line = lambda rows, at, which, magnitude, away: rows.select(
        "serialnumber", F.col(at).alias("at"), F.lit(which).alias("which"), column("double", "magnitude", magnitude), column("double", "distance", away)
    )
    # Dealt by instant as well, or one task would hold all distinct readings of a busy account.
    taken = phone.select("user", "timestamp", "x", "y", "z").where("timestamp is not null").repartition("user", "timestamp").distinct()
    moved = taken.join(owners, "user")
    measured = device.select("serialnumber", "sensorreadingtime", "distancefromobject").dropna(subset=["serialnumber", "sensorreadingtime"]).distinct()
    readings = line(moved, "timestamp", "phone", size, F.lit(None)).union(line(measured, "sensorreadingtime", "device", F.lit(None), distance))
    stretch = lambda at: at - F.pmod(at, F.lit(STRETCH))
    copied = readings.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(F.col("at")), stretch(F.col("at") + span - 1)))))
    asked = line(anchors.select("serialnumber", "sensorreadingtime").dropna().distinct(), "sensorreadingtime", "anchor", F.lit(None), F.lit(None))

    recent = Window.partitionBy("serialnumber", "stretch").orderBy("at").rangeBetween(1 - span, Window.currentRow)
    number = lambda which: F.count_if(F.col("which") == which).over(recent)
    described = copied.union(asked.withColumn("stretch", stretch(F.col("at")))).select(
        "serialnumber", F.col("at").alias("sensorreadingtime"), "which", number("phone").alias("phone_readings"), number("device").alias("device_readings"),
        F.avg("magnitude").over(recent).alias("mean_magnitude"), F.min("magnitude").over(recent).alias("min_magnitude"),
        F.max("magnitude").over(recent).alias("max_magnitude"), F.avg("distance").over(recent).alias("mean_distance"),
    )
    return described.where("which = 'anchor'").drop("which")
