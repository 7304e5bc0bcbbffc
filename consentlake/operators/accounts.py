"""What happened to an account: its changes of consent, and the device it really uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlake.operators import zones as z
from consentlake.operators.meetings import shared_instants


def consent_changes(customer: DataFrame, accelerometer: DataFrame) -> DataFrame:
    """One row per record whose research consent differs from the email's record before it,
    with the phone readings that one of the two consents covers and the other doesn't.

    Records are ordered by update instant (NULL first), then by consent (NULL last). Copies
    of a record, and the first record of an email, are no change.
    """
    records = customer.where(customer["email"].isNotNull()).select("email", "lastupdatedate", z.CONSENT).distinct()
    order = Window.partitionBy("email").orderBy(F.asc_nulls_first("lastupdatedate"), F.asc_nulls_last(z.CONSENT))
    changes = (
        records.select(
            "email", F.col("lastupdatedate").alias("changed_at"), F.lag(z.CONSENT).over(order).alias("consent_before"),
            F.col(z.CONSENT).alias("consent_after"), F.row_number().over(order).alias("_nth"),
        )
        .where((F.col("_nth") > 1) & ~F.col("consent_before").eqNullSafe(F.col("consent_after"))).drop("_nth")
    )
    earlier = F.least("consent_before", "consent_after")
    later = F.when(F.col("consent_before").isNotNull() & F.col("consent_after").isNotNull(), F.greatest("consent_before", "consent_after"))
    taken = accelerometer["timestamp"]
    affected = changes.join(
        accelerometer, (changes["email"] == accelerometer["user"]) & (taken >= earlier) & (later.isNull() | (taken < later))
    )
    # Changes that affect no reading count 0; an inner join lets a large account be split.
    counted = affected.select(*changes.columns, F.lit(1).alias("_n")).union(changes.withColumn("_n", F.lit(0)))
    return counted.groupBy(*changes.columns).agg(F.sum("_n").alias("readings_affected"))


def device_links(trusted_readings: DataFrame, curated: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """Each account's device, told by the instants at which both have readings.

    An account and a serial are linked if neither shares more instants with another; ties
    give several rows. ``recorded`` says whether a curated customer record has the link,
    ``device_readings`` how many readings the device has.
    """
    pairs = shared_instants(trusted_readings, "user", "timestamp", step_trainer, "serialnumber", "sensorreadingtime")
    best = lambda key: F.max("shared_instants").over(Window.partitionBy(key))
    links = pairs.withColumns({"_u": best("user"), "_s": best("serialnumber")}).where(
        (F.col("shared_instants") == F.col("_u")) & (F.col("shared_instants") == F.col("_s"))
    ).select(F.col("user").alias("email"), "serialnumber", "shared_instants")
    known = curated.select("email", "serialnumber").distinct().withColumn("recorded", F.lit(True))
    readings = step_trainer.groupBy("serialnumber").agg(F.count("*").alias("device_readings"))
    return links.join(known, ["email", "serialnumber"], "left").join(readings, "serialnumber").select(
        "email", "serialnumber", "shared_instants", F.coalesce("recorded", F.lit(False)).alias("recorded"), "device_readings"
    )
