"""Jobs that store results: the full run, sinks, erasure and the snapshot.

Every job here writes through the lake and returns what it stored, read back
by table name.  Replacing a table that the job itself reads is always staged
first, because Spark refuses to overwrite a table it is reading from.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.dates import utc_day
from consentlake.operators import erasure, people, snapshot
from consentlake.operators import zones as z
from consentlake.plans.refresh import note_full_run, replace_in_place
from consentlake.plans.zones import JOB_ORDER, ZONE_CTES, build_zones, run_jobs
from consentlake.sinks.lake import Lake
from consentlake.sinks.ledger import RunLedger
from consentlake.sources.json_files import read_feed
from consentlake.sources.landing import read_landing, read_table

# --- the full run -------------------------------------------------------------


def run_landing_to_training(lake: Lake, landing: str, run_id: str | None = None) -> DataFrame:
    """Run the five zone jobs in order, each reading its inputs back by name.

    Each finished job is recorded in the run ledger; calling again with the
    same ``run_id`` resumes after the last stored table.  Without a run id the
    run starts afresh, replacing every table (a re-run never duplicates rows).
    """
    spark = lake.spark
    feeds = read_landing(spark, landing)
    ledger = RunLedger(lake)
    run_id = run_id or uuid.uuid4().hex
    done = {step for step, (state, _) in ledger.states(run_id).items() if state == "done"}
    for name in JOB_ORDER:
        if name in done:
            continue
        run_jobs(lake, feeds, upto=name, skip=set(JOB_ORDER[: JOB_ORDER.index(name)]))
        ledger.record(run_id, name, "done")
    note_full_run(lake, feeds)
    return lake.table("machine_learning_curated")


def landing_to_training_run(spark: SparkSession, landing: str, run_id: str | None = None) -> DataFrame:
    """The whole data flow from the landing feeds to the stored training table."""
    return run_landing_to_training(Lake.for_source(spark, landing), landing, run_id)


def training_run_from_feeds(spark: SparkSession, landing: str) -> DataFrame:
    """The whole data flow over folders of JSON-lines files, one per feed; their malformed
    lines are stored apart as ``<feed>_quarantine``."""
    lake = Lake.for_source(spark, landing)
    for feed in schemas.FEEDS:
        lake.replace(read_feed(spark, f"{landing.rstrip('/')}/{feed}", feed)[1], f"{feed}_quarantine")
    return run_landing_to_training(lake, landing)


# --- sinks ----------------------------------------------------------------------

JSON_OPTIONS = {"compression": "snappy"}


def sink_json_append(spark: SparkSession, landing: str) -> DataFrame:
    """Append job 1's rows twice, as Snappy JSON, the second time from a new
    session; the table starts empty and keeps the first append's files."""
    trusted = z.require_consent(read_landing(spark, landing).customer)
    lake = Lake.for_source(spark, landing)
    name = "customer_trusted_json"
    lake.replace(trusted.limit(0), name, fmt="json", options=JSON_OPTIONS)
    lake.append(trusted, name, fmt="json", options=JSON_OPTIONS)
    again = spark.newSession()
    other = Lake(again, lake.root, lake.database, lake.fmt)
    other.append(z.require_consent(read_landing(again, landing).customer), name, fmt="json", options=JSON_OPTIONS)
    return lake.table(name).select(*schemas.CUSTOMER_COLUMNS)


def sink_schema_update(spark: SparkSession, landing: str) -> DataFrame:
    """Create a table without one column, then append rows that carry it: the
    stored schema grows and the first rows read the new column as NULL."""
    trusted = z.require_consent(read_landing(spark, landing).customer)
    lake = Lake.for_source(spark, landing)
    name = "customer_trusted_evolving"
    lake.replace(trusted.drop("sharewithfriendsasofdate"), name)
    lake.append(trusted, name)
    return lake.table(name).select(*schemas.CUSTOMER_COLUMNS)


def sink_partitioned(spark: SparkSession, landing: str) -> DataFrame:
    """Store the trusted device readings partitioned by reading day."""
    lake = Lake.for_source(spark, landing)
    device = run_jobs(lake, read_landing(spark, landing), upto="step_trainer_trusted")
    by_day = device.withColumn("reading_day", utc_day(device["sensorreadingtime"]))
    # A day's rows meet in a few tasks, not one file of every task in every day.
    spread = by_day.repartition("reading_day", F.pmod(F.xxhash64("serialnumber", "sensorreadingtime"), F.lit(8)))
    lake.replace(spread, "step_trainer_by_day", partition_by=("reading_day",))
    fresh = Lake(spark.newSession(), lake.root, lake.database, lake.fmt)
    return fresh.table("step_trainer_by_day").select(*schemas.STEP_TRAINER_COLUMNS, "reading_day")


def sink_replace(spark: SparkSession, landing: str) -> DataFrame:
    """Write job 1 in replace mode twice, the second time from a new session."""
    lake = Lake.for_source(spark, landing)
    lake.replace(z.require_consent(read_landing(spark, landing).customer), "customer_trusted_replaced")
    again = spark.newSession()
    other = Lake(again, lake.root, lake.database, lake.fmt)
    other.replace(z.require_consent(read_landing(again, landing).customer), "customer_trusted_replaced")
    return lake.table("customer_trusted_replaced").select(*schemas.CUSTOMER_COLUMNS)


# --- staged replacement, erasure ------------------------------------------------


def replace_staged(lake: Lake, df: DataFrame, name: str) -> DataFrame:
    """Replace ``name`` with ``df`` even when ``df`` reads ``name``.

    The result is stored in a staging table first; the target is then
    replaced from the staged copy.
    """
    staged = lake.replace(df, f"{name}__staged")
    return replace_in_place(lake, staged, name)


ERASABLE = (("customer_trusted", "email"), ("customers_curated", "email"), ("accelerometer_trusted", "user"))


def erase_everywhere(lake: Lake, requests: DataFrame, run_id: str,
                     tables: tuple[tuple[str, str], ...] = ERASABLE) -> DataFrame:
    """Erase requested accounts from each stored table; report what each lost.

    Per table the run records ``staged`` (result and report stored) and then
    ``replaced``.  A stopped run called again with the same ``run_id``
    finishes a staged table from its staged copy and reuses stored reports,
    so it completes with the same result.
    """
    spark = lake.spark
    ledger = RunLedger(lake)
    states = ledger.states(run_id)
    reports = []
    for name, key in tables:
        state, detail = states.get(name, ("", ""))
        if state not in ("staged", "replaced"):
            report = erasure.erasure_summary(lake.table(name), requests, name, key).first().asDict()
            lake.replace(erasure.erase(lake.table(name), requests, key), f"{name}__staged")
            detail = json.dumps(report)
            ledger.record(run_id, name, "staged", detail)
            state = "staged"
        if state == "staged":
            replace_in_place(lake, lake.table(f"{name}__staged"), name)
            ledger.record(run_id, name, "replaced", detail)
        reports.append(json.loads(detail))
    return spark.createDataFrame(
        [(r["table_name"], r["rows_before"], r["rows_erased"], r["accounts_erased"]) for r in reports],
        "table_name string, rows_before bigint, rows_erased bigint, accounts_erased bigint",
    )


def erasure_audit_trail(spark: SparkSession, landing: str) -> DataFrame:
    """Evidence per erasure request: the rows its account has in each table an
    erasure rewrites, before erasing, and whether it is the first request for
    that account."""
    zones = build_zones(read_landing(spark, landing))
    requests = read_table(spark, landing, "erasure_requests")
    return erasure.audit_trail(requests, {
        "customer_trusted": (zones.customer_trusted, "email"),
        "customers_curated": (zones.customers_curated, "email"),
        "accelerometer_trusted": (zones.accelerometer_trusted, "user"),
    })


def erasure_residue(lake: Lake, requests: DataFrame) -> DataFrame:
    """Rows of requested accounts in any table of the lake, whichever job stored it. A zone
    job that runs again brings erased rows back from landing; this shows them."""
    return erasure.residue({name: lake.table(name) for name in lake.names()}, requests)


def erase_customers(spark: SparkSession, landing: str) -> DataFrame:
    """Build the curated customers, erase requested accounts from them, and
    store the table again (staged, since the job reads the table it replaces)."""
    lake = Lake.for_source(spark, landing)
    run_jobs(lake, read_landing(spark, landing), upto="customers_curated")
    requests = read_table(spark, landing, "erasure_requests")
    return replace_staged(lake, erasure.erase(lake.table("customers_curated"), requests), "customers_curated")


def erase_all_zones(spark: SparkSession, landing: str) -> DataFrame:
    """Build the trusted and curated zones, then erase requested accounts from
    every table holding an email and report the loss per table."""
    lake = Lake.for_source(spark, landing)
    run_jobs(lake, read_landing(spark, landing), upto="customers_curated")
    requests = read_table(spark, landing, "erasure_requests")
    return erase_everywhere(lake, requests, run_id=uuid.uuid4().hex)


def erase_people(lake: Lake, customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Erase all accounts of the people behind ``requests`` from the stored trusted customers.

    Returns the erased accounts. What ties each further account to a request is stored as
    ``erased_account_ties``, before anything is erased.
    """
    accounts, ties = people.requested_people(customer, requests)
    lake.replace(ties, "erased_account_ties")
    replace_staged(lake, erasure.erase(lake.table("customer_trusted"), accounts.select(F.col("account").alias("email"))), "customer_trusted")
    return accounts


def erase_linked_accounts(spark: SparkSession, landing: str) -> DataFrame:
    """Erase requesters' further accounts too, told by name and phone or device, and list them all."""
    lake = Lake.for_source(spark, landing)
    feeds = read_landing(spark, landing)
    run_jobs(lake, feeds, upto="customer_trusted")
    return erase_people(lake, feeds.customer, read_table(spark, landing, "erasure_requests"))


# --- snapshot --------------------------------------------------------------------

SNAPSHOT = "customer_latest"


def merge_latest(lake: Lake, batch: DataFrame, name: str = SNAPSHOT, buckets: int = 64) -> DataFrame:
    """Upsert ``batch`` into the latest-record snapshot.

    The snapshot is stored partitioned by a hash bucket of the email; a merge
    recomputes only the buckets the batch touches and overwrites just those
    partitions. A batch of many emails touches all buckets.
    """
    spark = lake.spark
    incoming = snapshot.with_bucket(batch.where(batch["email"].isNotNull()).select(*schemas.CUSTOMER_COLUMNS),
                                    buckets)
    if lake.exists(name):
        current = lake.table(name)
        touched = incoming.select(snapshot.BUCKET).distinct()
        affected = current.join(touched, snapshot.BUCKET, "left_semi").select(*schemas.CUSTOMER_COLUMNS)
        merged = snapshot.latest_per_email(affected.unionByName(incoming.drop(snapshot.BUCKET)))
        staged = lake.replace(snapshot.with_bucket(merged, buckets).repartition(snapshot.BUCKET), f"{name}__staged",
                              partition_by=(snapshot.BUCKET,))
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(mode_key)
        spark.conf.set(mode_key, "dynamic")
        try:
            staged.repartition(snapshot.BUCKET).write.insertInto(lake.qualified(name), overwrite=True)
        finally:
            spark.conf.set(mode_key, previous)
        spark.catalog.refreshTable(lake.qualified(name))
    else:
        lake.replace(snapshot.with_bucket(snapshot.latest_per_email(incoming), buckets).repartition(snapshot.BUCKET), name,
                     partition_by=(snapshot.BUCKET,))
    return lake.table(name).select(*schemas.CUSTOMER_COLUMNS)


def latest_customer_per_email(spark: SparkSession, landing: str) -> DataFrame:
    """Merge every customer record into the snapshot of each email's latest.

    Merging is idempotent, so running the job again over the same records
    leaves the snapshot unchanged.
    """
    lake = Lake.for_source(spark, landing)
    return merge_latest(lake, read_landing(spark, landing).customer)


# --- reference SQL (DuckDB) --------------------------------------------------------

_NORMAL = "lower(trim({}, ' \t\r\n'))"
ERASE_CUSTOMERS_SQL = (
    "WITH ct AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL), "
    'acc AS (SELECT a.* FROM accelerometer_landing a JOIN ct c ON a."user" = c.email '
    'AND a."timestamp" >= c.sharewithresearchasofdate), '
    'cc AS (SELECT DISTINCT c.* FROM ct c JOIN acc a ON c.email = a."user") '
    "SELECT * FROM cc WHERE email IS NULL OR NOT EXISTS (SELECT 1 FROM erasure_requests r "
    f"WHERE {_NORMAL.format('r.email')} = {_NORMAL.format('cc.email')})"
)
ERASE_ALL_ZONES_SQL = (
    "WITH ct AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL), "
    'acc AS (SELECT a."user", a."timestamp", a.x, a.y, a.z FROM accelerometer_landing a JOIN ct c '
    'ON a."user" = c.email AND a."timestamp" >= c.sharewithresearchasofdate), '
    'cc AS (SELECT DISTINCT c.* FROM ct c JOIN acc a ON c.email = a."user"), '
    f"rk AS (SELECT DISTINCT {_NORMAL.format('email')} AS k FROM erasure_requests), "
    + ", ".join(
        f"{t}_m AS (SELECT {_NORMAL.format(key)} AS k, {_NORMAL.format(key)} IN (SELECT k FROM rk) AS hit FROM {t})"
        for t, key in (("ct", "email"), ("cc", "email"), ("acc", '"user"'))
    )
    + " "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE hit) AS rows_erased, "
        f"COUNT(DISTINCT k) FILTER (WHERE hit) AS accounts_erased FROM {t}_m"
        for name, t in (("customer_trusted", "ct"), ("customers_curated", "cc"), ("accelerometer_trusted", "acc"))
    )
)
LATEST_CUSTOMER_PER_EMAIL_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM customer_landing WHERE email IS NOT NULL), "
    "m AS (SELECT email, MAX(lastupdatedate) AS m FROM d GROUP BY email) "
    "SELECT d.* FROM d JOIN m ON d.email = m.email AND d.lastupdatedate IS NOT DISTINCT FROM m.m"
)
SINK_PARTITIONED_SQL = (
    f"WITH {ZONE_CTES} SELECT s.*, strftime(epoch_ms(s.sensorreadingtime), '%Y-%m-%d') AS reading_day "
    "FROM step_trainer_trusted s"
)
LANDING_TO_TRAINING_RUN_SQL = f"WITH {ZONE_CTES} SELECT * FROM machine_learning_curated"
SINK_REPLACE_SQL = "SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL"
SINK_JSON_APPEND_SQL = f"{SINK_REPLACE_SQL} UNION ALL {SINK_REPLACE_SQL}"
SINK_SCHEMA_UPDATE_SQL = (
    "SELECT customername, email, phone, birthday, serialnumber, registrationdate, lastupdatedate, "
    "sharewithresearchasofdate, sharewithpublicasofdate, NULL::BIGINT AS sharewithfriendsasofdate "
    f"FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL UNION ALL {SINK_REPLACE_SQL}"
)
ERASURE_AUDIT_TRAIL_SQL = (
    f"WITH {ZONE_CTES}, r AS (SELECT request_id, email, requested_at, {_NORMAL.format('email')} AS erase_key "
    "FROM erasure_requests), "
    "f AS (SELECT erase_key, arg_min(request_id, (requested_at, request_id)) AS first_id FROM r GROUP BY erase_key) "
    "SELECT r.request_id, r.email, r.requested_at, r.erase_key, r.request_id = f.first_id AS first_request, "
    f"(SELECT COUNT(*) FROM customer_trusted c WHERE {_NORMAL.format('c.email')} = r.erase_key) "
    "AS customer_trusted_rows, "
    f"(SELECT COUNT(*) FROM customers_curated c WHERE {_NORMAL.format('c.email')} = r.erase_key) "
    "AS customers_curated_rows, "
    f"(SELECT COUNT(*) FROM accelerometer_trusted a WHERE {_NORMAL.format('a.\"user\"')} = r.erase_key) "
    "AS accelerometer_trusted_rows FROM r JOIN f ON r.erase_key = f.erase_key"
)
