"""Job 5 as a stream: device and phone readings of the same instant, paired as either arrives.

A pair may complete whenever its second reading lands, however late. Readings are therefore
kept in a table of arrivals by batch and day, not in the memory of a streaming join. Each
batch pairs its own readings with each other and with earlier ones of the same days. These
are ordinary joins, so an instant with very many readings is split between tasks.

Every batch writes into partitions of its own, which a repeated batch replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consentlake import schemas
from consentlake.functions.dates import DAY
from consentlake.operators import steps
from consentlake.plans.steps import load_detector
from consentlake.sinks.lake import Lake
from consentlake.streaming.zones import (
    FILES_PER_BATCH,
    append_device_readings,
    append_phone_readings,
    checkpoint_of,
    read_stream,
    run_to_completion,
)

DEVICE = ["serialnumber", "distancefromobject"]
PHONE = ["x", "y", "z"]
ARRIVAL = "from_phone boolean, instant bigint, serialnumber string, distancefromobject int, x double, y double, z double"


def _pairs(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Pairs of arrivals of which at least one came with the batch. Each reading is moved once."""
    new = F.col("batch_id") == batch_id
    device = arrived.where("not from_phone").select(F.col("instant").alias("sensorreadingtime"), *DEVICE, new.alias("new_device"))
    phone = arrived.where("from_phone").select(F.col("instant").alias("taken"), *PHONE, new.alias("new_phone"))
    met = (F.col("sensorreadingtime") == F.col("taken")) & (F.col("new_device") | F.col("new_phone"))
    return device.join(phone, met).select(*schemas.TRAINING_COLUMNS)


def align_stream(device: DataFrame, phone: DataFrame, lake: Lake, name: str,
                 finish: Callable[[DataFrame], DataFrame] = lambda pairs: pairs, available_now: bool = True) -> StreamingQuery:
    """Start appending the pairs of two streams of readings to table ``name``.

    ``finish`` may add columns to the pairs. Readings without an instant have no pair.
    """
    arrivals = lake.location(f"{name}_arrivals")

    def align(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("day", F.floor(F.col("instant") / DAY))
        dated.write.mode("overwrite").partitionBy("day").parquet(f"{arrivals}/batch_id={batch_id}")
        arrived = spark.read.schema(f"{ARRIVAL}, batch_id bigint, day bigint").parquet(arrivals)
        new = arrived.where(F.col("batch_id") == batch_id)
        # One number per day that the batch touches, so that only these days are read.
        days = [row["day"] for row in new.select("day").distinct().collect()]
        pairs = _pairs(arrived.where((F.col("batch_id") <= batch_id) & F.col("day").isin(days)), batch_id)
        lake.put_part(finish(pairs), name, batch_id, "batch_id")

    one = device.select(F.lit(False).alias("from_phone"), F.col("sensorreadingtime").alias("instant"), *DEVICE, *[F.lit(None).cast("double").alias(c) for c in PHONE])
    other = phone.select(F.lit(True).alias("from_phone"), F.col("timestamp").alias("instant"), F.lit(None).cast("string").alias(DEVICE[0]), F.lit(None).cast("int").alias(DEVICE[1]), *PHONE)
    writer = one.union(other).where("instant is not null").writeStream.foreachBatch(align).option("checkpointLocation", checkpoint_of(lake, name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _align_trusted(spark: SparkSession, landing: str, name: str, finish: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Run the two gate streams, which pick up new files, and then pair what they appended.

    The pairs have a database of their own for each state of both gates.
    """
    devices, phones = append_device_readings(spark, landing), append_phone_readings(spark, landing)
    lake = Lake(spark, phones.root, f"{phones.database}_{devices.database.rsplit('_', 1)[1]}")
    device = read_stream(spark, devices.location("step_trainer_trusted"), schemas.STEP_TRAINER, max_files_per_trigger=FILES_PER_BATCH)
    phone = read_stream(spark, phones.location("accelerometer_trusted"), schemas.ACCELEROMETER, max_files_per_trigger=FILES_PER_BATCH)
    run_to_completion(align_stream(device, phone, lake, name, finish))
    return lake.table(name).drop("batch_id")


def stream_training_alignment(spark: SparkSession, landing: str) -> DataFrame:
    """Job 5 incrementally over the tables that the gate streams append to."""
    return _align_trusted(spark, landing, "machine_learning_curated")


def stream_step_detection(spark: SparkSession, landing: str) -> DataFrame:
    """Score readings with the stored step detector as they arrive (trained first if none is stored)."""
    model = load_detector(spark, landing)
    return _align_trusted(spark, landing, "step_detections", lambda pairs: steps.score(model, pairs))
