"""Declared schemas of the landing feeds and the zone tables.

Every instant is Unix epoch milliseconds held as ``bigint``.  ``phone`` and
``birthday`` stay text on purpose: phones keep leading zeros and birthdays
may hold values that are not valid dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER = StructType(
    [
        StructField("customername", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("birthday", StringType()),
        StructField("serialnumber", StringType()),
        StructField("registrationdate", LongType()),
        StructField("lastupdatedate", LongType()),
        StructField("sharewithresearchasofdate", LongType()),
        StructField("sharewithpublicasofdate", LongType()),
        StructField("sharewithfriendsasofdate", LongType()),
    ]
)

ACCELEROMETER = StructType(
    [
        StructField("user", StringType()),
        StructField("timestamp", LongType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("z", DoubleType()),
    ]
)

STEP_TRAINER = StructType(
    [
        StructField("sensorreadingtime", LongType()),
        StructField("serialnumber", StringType()),
        StructField("distancefromobject", IntegerType()),
    ]
)

TRAINING = StructType(list(STEP_TRAINER.fields) + [ACCELEROMETER["x"], ACCELEROMETER["y"], ACCELEROMETER["z"]])

CUSTOMER_COLUMNS = CUSTOMER.fieldNames()
ACCELEROMETER_COLUMNS = ACCELEROMETER.fieldNames()
STEP_TRAINER_COLUMNS = STEP_TRAINER.fieldNames()
# The training table keeps device telemetry and the three phone axes only.
TRAINING_COLUMNS = TRAINING.fieldNames()

# Schema of each landing feed, keyed by the feed's folder name under landing/.
FEEDS = {
    "customer": CUSTOMER,
    "accelerometer": ACCELEROMETER,
    "step_trainer": STEP_TRAINER,
}

# Identifier columns that must never reach the training table.
IDENTIFIER_COLUMNS = ("user", "email")


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, with every name back-quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
