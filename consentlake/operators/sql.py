"""Zone rules as Spark SQL over named DataFrames.

``sql_transform`` binds DataFrames to names in one statement, the way a
reviewer reads a rule: as plain SQL.  The statements below are the SQL forms
of the five zone rules; Catalyst plans them exactly like the DataFrame forms
in ``consentlake.operators.zones``.  ``timestamp`` and ``user`` are reserved
words and are back-quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_transform(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each ``{name}`` bound to the DataFrame passed as ``name``."""
    return spark.sql(query, **frames)


CONSENT_PRESENT = "SELECT * FROM {customers} WHERE sharewithresearchasofdate IS NOT NULL"

CONSENT_CUTOFF = (
    "SELECT a.`user`, a.`timestamp`, a.x, a.y, a.z FROM {readings} a "
    "JOIN {trusted} c ON a.`user` = c.email AND a.`timestamp` >= c.sharewithresearchasofdate"
)

ACTIVE_CUSTOMERS = (
    "SELECT DISTINCT c.* FROM {trusted} c LEFT SEMI JOIN "
    "(SELECT DISTINCT `user` FROM {readings} WHERE `user` IS NOT NULL) a ON c.email = a.`user`"
)

DEVICE_GATE = (
    "SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject FROM {device} s "
    "JOIN {customers} c ON s.serialnumber = c.serialnumber"
)

TIME_ALIGNMENT = (
    "SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a.x, a.y, a.z "
    "FROM {device} s JOIN {phone} a ON s.sensorreadingtime = a.`timestamp`"
)


def zone_tables_sql(spark: SparkSession, customers: DataFrame, readings: DataFrame,
                    device: DataFrame) -> dict[str, DataFrame]:
    """The five zone tables computed through the SQL forms of the rules."""
    trusted = sql_transform(spark, CONSENT_PRESENT, customers=customers)
    acc = sql_transform(spark, CONSENT_CUTOFF, readings=readings, trusted=trusted)
    curated = sql_transform(spark, ACTIVE_CUSTOMERS, trusted=trusted, readings=acc)
    step = sql_transform(spark, DEVICE_GATE, device=device, customers=curated)
    training = sql_transform(spark, TIME_ALIGNMENT, device=step, phone=acc)
    return {
        "customer_trusted": trusted,
        "accelerometer_trusted": acc,
        "customers_curated": curated,
        "step_trainer_trusted": step,
        "machine_learning_curated": training,
    }
