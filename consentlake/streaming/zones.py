"""The zone jobs as incremental streams.

Sources are file streams over the landing tables, each a file or a folder of
files. Files are added, never changed: one that is overwritten under its name
is not read again. Every query keeps its progress in
a checkpoint under the lake and writes through Spark's file sink, whose
commit log makes output exactly-once across stops and restarts.  A run with
``availableNow`` processes what has landed and stops, so the same code serves
scheduled incremental runs and continuous ones.

No watermark is set: readings may land days late and must not be dropped.
The consent and device gates are stream-static joins, which keep no state.

Appended rows can't follow a gate that changes. Each state of a gate therefore
has its own database: after a consent has changed, the next run builds its
tables there from all landing files, and earlier ones stay as they were.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from consentlake import schemas
from consentlake.operators import zones as z
from consentlake.plans.zones import run_jobs
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import read_landing, table_path


# Files per micro-batch for the registered streams: a large backlog is worked
# off in bounded batches (``availableNow`` honours the limit) rather than one.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, folder: str, schema: StructType, name: str | None = None,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``folder``, or of the table ``name`` in it, be it a file or a
    folder of part files."""
    reader = spark.readStream.format(fmt).schema(schema)
    if name:
        # Only as a pattern may the path of a file stream be a single file as well.
        folder = table_path(folder, name).replace(".parquet", ".[p]arquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def checkpoint_of(lake: Lake, name: str) -> str:
    """The checkpoint folder of the stream writing table ``name``."""
    return f"{lake.root}/{lake.database}/_checkpoints/{name}"


def start_append(df: DataFrame, lake: Lake, name: str, available_now: bool = True,
                 query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a lake table through the file sink."""
    writer = (
        df.writeStream.format(lake.fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_of(lake, name))
        .option("path", lake.location(name))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(lake.qualified(name))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def customer_trusted_stream(customers: DataFrame) -> DataFrame:
    """Job 1 on a stream of customer records (stateless filter)."""
    return z.require_consent(customers)


def accelerometer_trusted_stream(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Job 2 on a stream of readings against a static trusted-customer table."""
    return z.consent_gate(readings, trusted)


def step_trainer_trusted_stream(readings: DataFrame, curated: DataFrame) -> DataFrame:
    """Job 4 on a stream of device readings against static curated customers."""
    return z.device_gate(readings, curated)


def stream_lake(spark: SparkSession, source: str) -> Lake:
    """The lake database the streaming jobs append to."""
    return Lake.for_source(spark, source, suffix="_stream")


def gate_lake(spark: SparkSession, source: str, gate: DataFrame) -> Lake:
    """The lake database of streams that pass ``gate`` as it is now."""
    rows = F.sum(F.xxhash64(*gate.columns).cast("decimal(38,0)"))
    state = hashlib.sha1(repr(tuple(gate.agg(F.count("*"), rows).first())).encode()).hexdigest()[:8]
    return Lake.for_source(spark, source, suffix=f"_stream_{state}")


def stream_customer_trusted(spark: SparkSession, landing: str) -> DataFrame:
    """Job 1 incrementally over the customer landing files."""
    lake = stream_lake(spark, landing)
    src = read_stream(spark, landing, schemas.CUSTOMER, "customer_landing", max_files_per_trigger=FILES_PER_BATCH)
    run_to_completion(start_append(customer_trusted_stream(src), lake, "customer_trusted"))
    return lake.table("customer_trusted")


def append_phone_readings(spark: SparkSession, landing: str) -> Lake:
    """Gate newly landed phone readings on the trusted customers; return the lake that holds them."""
    trusted = run_jobs(Lake.for_source(spark, landing), read_landing(spark, landing), upto="customer_trusted")
    lake = gate_lake(spark, landing, trusted.select("email", z.CONSENT))
    src = read_stream(spark, landing, schemas.ACCELEROMETER, "accelerometer_landing", max_files_per_trigger=FILES_PER_BATCH)
    run_to_completion(start_append(accelerometer_trusted_stream(src, trusted), lake, "accelerometer_trusted"))
    return lake


def append_device_readings(spark: SparkSession, landing: str) -> Lake:
    """Gate newly landed device readings on the curated customers; return the lake that holds them."""
    batch, feeds = Lake.for_source(spark, landing), read_landing(spark, landing)
    trusted = run_jobs(batch, feeds, upto="customer_trusted")
    # Only the readings' users and instants are needed here, so the readings aren't stored again.
    curated = batch.replace(z.active_customers(trusted, z.consent_gate(feeds.accelerometer, trusted)), "customers_curated", parts=True)
    lake = gate_lake(spark, landing, curated.select("serialnumber"))
    src = read_stream(spark, landing, schemas.STEP_TRAINER, "step_trainer_landing", max_files_per_trigger=FILES_PER_BATCH)
    run_to_completion(start_append(step_trainer_trusted_stream(src, curated), lake, "step_trainer_trusted"))
    return lake


def stream_accelerometer_trusted(spark: SparkSession, landing: str) -> DataFrame:
    """Job 2 incrementally: arriving readings gated on the stored trusted customers."""
    return append_phone_readings(spark, landing).table("accelerometer_trusted")


def stream_step_trainer_trusted(spark: SparkSession, landing: str) -> DataFrame:
    """Job 4 incrementally: arriving device readings gated on stored curated customers."""
    return append_device_readings(spark, landing).table("step_trainer_trusted")
