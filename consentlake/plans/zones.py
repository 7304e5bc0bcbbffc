"""The landing → trusted → curated data flow.

``build_zones`` composes the five rules lazily, so audits can reuse them in
one Catalyst plan.  The ``job_*`` functions are the stored form: each reads
its upstream tables back by name from the lake and replaces its own table,
so re-running a job never duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import zones as z
from consentlake.operators.checks import refuse_identifiers
from consentlake.operators.nearest import align_nearest
from consentlake.operators.sql import zone_tables_sql
from consentlake.schemas import TRAINING_COLUMNS
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import LandingFeeds, read_landing


JOB_ORDER = [
    "customer_trusted",
    "accelerometer_trusted",
    "customers_curated",
    "step_trainer_trusted",
    "machine_learning_curated",
]


@dataclass(frozen=True)
class Zones:
    """The five zone tables of one run, as DataFrames."""

    customer_trusted: DataFrame
    accelerometer_trusted: DataFrame
    customers_curated: DataFrame
    step_trainer_trusted: DataFrame
    machine_learning_curated: DataFrame


def build_zones(feeds: LandingFeeds, cutoff: bool = True, gate: str = "curated") -> Zones:
    """Compose the five rules over the landing feeds.

    ``cutoff=False`` drops the consent cut-off from job 2 (the baseline);
    ``gate="trusted"`` gates device readings on trusted instead of curated
    customer records.
    """
    customer_trusted = z.require_consent(feeds.customer)
    accelerometer_trusted = z.consent_gate(feeds.accelerometer, customer_trusted, cutoff=cutoff)
    customers_curated = z.active_customers(customer_trusted, accelerometer_trusted)
    gating = customers_curated if gate == "curated" else customer_trusted
    step_trainer_trusted = z.device_gate(feeds.step_trainer, gating)
    training = z.training_table(step_trainer_trusted, accelerometer_trusted)
    return Zones(customer_trusted, accelerometer_trusted, customers_curated, step_trainer_trusted, training)


def stored_zones(lake: Lake) -> Zones:
    """The five zone tables as stored in the lake, for audits of a finished run."""
    return Zones(*[lake.table(name) for name in JOB_ORDER])


# --- stored jobs -------------------------------------------------------------


def job_customer_trusted(lake: Lake, customer_landing: DataFrame) -> DataFrame:
    """Job 1: store the consenting customer records as ``customer_trusted``."""
    return lake.replace(z.require_consent(customer_landing), "customer_trusted", parts=True)


def job_accelerometer_trusted(lake: Lake, accelerometer_landing: DataFrame) -> DataFrame:
    """Job 2: gate phone readings on ``customer_trusted`` read back by name."""
    trusted = lake.table("customer_trusted")
    return lake.replace(z.consent_gate(accelerometer_landing, trusted), "accelerometer_trusted", parts=True)


def job_customers_curated(lake: Lake) -> DataFrame:
    """Job 3: keep trusted customers that have a trusted reading."""
    out = z.active_customers(lake.table("customer_trusted"), lake.table("accelerometer_trusted"))
    return lake.replace(out, "customers_curated", parts=True)


def job_step_trainer_trusted(lake: Lake, step_trainer_landing: DataFrame) -> DataFrame:
    """Job 4: gate device readings on the serials of ``customers_curated``."""
    out = z.device_gate(step_trainer_landing, lake.table("customers_curated"))
    return lake.replace(out, "step_trainer_trusted", parts=True)


def store_training_table(lake: Lake, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the training table; refused before any write if a column
    identifies people."""
    return lake.replace(refuse_identifiers(rows, "machine_learning_curated"), "machine_learning_curated", parts=True)


def job_machine_learning_curated(lake: Lake) -> DataFrame:
    """Job 5: align trusted device and phone readings; refuse identifiers."""
    return store_training_table(lake, z.training_table(lake.table("step_trainer_trusted"), lake.table("accelerometer_trusted")))


def run_jobs(lake: Lake, feeds: LandingFeeds, upto: str = "machine_learning_curated",
             skip: set[str] | None = None) -> DataFrame:
    """Run the stored jobs in dependency order up to and including ``upto``.

    Jobs named in ``skip`` are assumed stored already (a resumed run).
    """
    steps = {
        "customer_trusted": lambda: job_customer_trusted(lake, feeds.customer),
        "accelerometer_trusted": lambda: job_accelerometer_trusted(lake, feeds.accelerometer),
        "customers_curated": lambda: job_customers_curated(lake),
        "step_trainer_trusted": lambda: job_step_trainer_trusted(lake, feeds.step_trainer),
        "machine_learning_curated": lambda: job_machine_learning_curated(lake),
    }
    result = None
    for name in JOB_ORDER[: JOB_ORDER.index(upto) + 1]:
        result = lake.table(name) if skip and name in skip else steps[name]()
    return result


def _stored(spark: SparkSession, landing: str, upto: str) -> DataFrame:
    lake = Lake.for_source(spark, landing)
    return run_jobs(lake, read_landing(spark, landing), upto)


def customer_trusted(spark: SparkSession, landing: str) -> DataFrame:
    """Job 1 over a landing folder, stored and read back."""
    return _stored(spark, landing, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, landing: str) -> DataFrame:
    """Job 2 over a landing folder (job 1 first), stored and read back."""
    return _stored(spark, landing, "accelerometer_trusted")


def customers_curated(spark: SparkSession, landing: str) -> DataFrame:
    """Job 3 over a landing folder (jobs 1–2 first), stored and read back."""
    return _stored(spark, landing, "customers_curated")


def step_trainer_trusted(spark: SparkSession, landing: str) -> DataFrame:
    """Job 4 over a landing folder (jobs 1–3 first), stored and read back."""
    return _stored(spark, landing, "step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, landing: str) -> DataFrame:
    """Job 5 over a landing folder (jobs 1–4 first), stored and read back."""
    return _stored(spark, landing, "machine_learning_curated")


# --- variants, computed without storing --------------------------------------


def consent_gate_semi(spark: SparkSession, landing: str) -> DataFrame:
    """Job 2 as a membership test: each phone reading at most once."""
    feeds = read_landing(spark, landing)
    return z.consent_gate_semi(feeds.accelerometer, z.require_consent(feeds.customer))


def device_gate_semi(spark: SparkSession, landing: str) -> DataFrame:
    """Job 4 as a membership test: each device reading at most once."""
    feeds = read_landing(spark, landing)
    return z.device_gate_semi(feeds.step_trainer, build_zones(feeds).customers_curated)


def accelerometer_trusted_no_cutoff(spark: SparkSession, landing: str) -> DataFrame:
    """Baseline job 2: readings of any account with a trusted record."""
    return build_zones(read_landing(spark, landing), cutoff=False).accelerometer_trusted


def customers_curated_no_cutoff(spark: SparkSession, landing: str) -> DataFrame:
    """Baseline job 3: trusted records with any reading at all."""
    return build_zones(read_landing(spark, landing), cutoff=False).customers_curated


def step_trainer_trusted_no_cutoff(spark: SparkSession, landing: str) -> DataFrame:
    """Baseline job 4: device readings gated on the baseline curated records."""
    return build_zones(read_landing(spark, landing), cutoff=False).step_trainer_trusted


def machine_learning_curated_no_cutoff(spark: SparkSession, landing: str) -> DataFrame:
    """Baseline job 5: alignment of the baseline device and phone readings."""
    return build_zones(read_landing(spark, landing), cutoff=False).machine_learning_curated


def step_trainer_trusted_by_trusted_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Job 4 gated on trusted (not curated) customer records."""
    return build_zones(read_landing(spark, landing), gate="trusted").step_trainer_trusted


def machine_learning_curated_by_trusted_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Job 5 over the trusted-gate device readings."""
    return build_zones(read_landing(spark, landing), gate="trusted").machine_learning_curated


def owner_scoped_alignment(spark: SparkSession, landing: str) -> DataFrame:
    """Training rows that pair a device only with its owners' phone readings."""
    feeds = read_landing(spark, landing)
    zones = build_zones(feeds)
    out = z.align_by_owner(feeds.step_trainer, zones.customers_curated, zones.accelerometer_trusted)
    return z.keep_columns(out, TRAINING_COLUMNS)


def align_nearest_readings(spark: SparkSession, landing: str) -> DataFrame:
    """Device readings with their owners' nearest phone readings, up to half a second away."""
    feeds = read_landing(spark, landing)
    zones = build_zones(feeds)
    return align_nearest(feeds.step_trainer, zones.customers_curated, zones.accelerometer_trusted)


def machine_learning_curated_sql(spark: SparkSession, landing: str) -> DataFrame:
    """The training table computed through the Spark SQL forms of the five rules,
    each statement run over named DataFrames."""
    feeds = read_landing(spark, landing)
    return zone_tables_sql(spark, feeds.customer, feeds.accelerometer, feeds.step_trainer)["machine_learning_curated"]


def device_consent_cutoff(spark: SparkSession, landing: str) -> DataFrame:
    """Job 4 with readings before the gating record's consent dropped."""
    feeds = read_landing(spark, landing)
    return z.device_gate_with_cutoff(feeds.step_trainer, build_zones(feeds).customers_curated)


# --- reference SQL (DuckDB), one statement per result ------------------------

_TRUSTED = "customer_trusted AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL)"
_ACC_TRUSTED = (
    'accelerometer_trusted AS (SELECT a."user", a."timestamp", a.x, a.y, a.z '
    "FROM accelerometer_landing a JOIN customer_trusted c "
    'ON a."user" = c.email AND a."timestamp" >= c.sharewithresearchasofdate)'
)
_CURATED = (
    "customers_curated AS (SELECT DISTINCT c.* FROM customer_trusted c "
    'JOIN accelerometer_trusted a ON c.email = a."user")'
)
_STEP_TRUSTED = (
    "step_trainer_trusted AS (SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject "
    "FROM step_trainer_landing s JOIN customers_curated c ON s.serialnumber = c.serialnumber)"
)
_TRAINING = (
    "machine_learning_curated AS (SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, "
    'a.x, a.y, a.z FROM step_trainer_trusted s JOIN accelerometer_trusted a ON s.sensorreadingtime = a."timestamp")'
)
ZONE_CTES = ",\n".join([_TRUSTED, _ACC_TRUSTED, _CURATED, _STEP_TRUSTED, _TRAINING])

CUSTOMER_TRUSTED_SQL = f"WITH {ZONE_CTES} SELECT * FROM customer_trusted"
ACCELEROMETER_TRUSTED_SQL = f"WITH {ZONE_CTES} SELECT * FROM accelerometer_trusted"
CUSTOMERS_CURATED_SQL = f"WITH {ZONE_CTES} SELECT * FROM customers_curated"
STEP_TRAINER_TRUSTED_SQL = f"WITH {ZONE_CTES} SELECT * FROM step_trainer_trusted"
MACHINE_LEARNING_CURATED_SQL = f"WITH {ZONE_CTES} SELECT * FROM machine_learning_curated"

CONSENT_GATE_SEMI_SQL = (
    'SELECT a.* FROM accelerometer_landing a WHERE EXISTS (SELECT 1 FROM customer_landing c '
    'WHERE c.sharewithresearchasofdate IS NOT NULL AND c.email = a."user" '
    'AND c.sharewithresearchasofdate <= a."timestamp")'
)
DEVICE_GATE_SEMI_SQL = (
    f"WITH {ZONE_CTES} SELECT s.* FROM step_trainer_landing s WHERE EXISTS "
    "(SELECT 1 FROM customers_curated c WHERE c.serialnumber = s.serialnumber)"
)

_NO_CUTOFF = (
    "WITH customer_trusted AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL), "
    'acc AS (SELECT a."user", a."timestamp", a.x, a.y, a.z FROM accelerometer_landing a '
    'JOIN customer_trusted c ON a."user" = c.email), '
    'cur AS (SELECT DISTINCT c.* FROM customer_trusted c JOIN acc a ON c.email = a."user"), '
    "step AS (SELECT s.* FROM step_trainer_landing s JOIN cur c ON s.serialnumber = c.serialnumber), "
    "ml AS (SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a.x, a.y, a.z "
    'FROM step s JOIN acc a ON s.sensorreadingtime = a."timestamp") '
)
ACCELEROMETER_TRUSTED_NO_CUTOFF_SQL = _NO_CUTOFF + "SELECT * FROM acc"
CUSTOMERS_CURATED_NO_CUTOFF_SQL = _NO_CUTOFF + "SELECT * FROM cur"
STEP_TRAINER_TRUSTED_NO_CUTOFF_SQL = _NO_CUTOFF + "SELECT * FROM step"
MACHINE_LEARNING_CURATED_NO_CUTOFF_SQL = _NO_CUTOFF + "SELECT * FROM ml"

STEP_TRAINER_TRUSTED_BY_TRUSTED_GATE_SQL = (
    f"WITH {ZONE_CTES} SELECT s.* FROM step_trainer_landing s "
    "JOIN customer_trusted c ON s.serialnumber = c.serialnumber"
)
MACHINE_LEARNING_CURATED_BY_TRUSTED_GATE_SQL = (
    f"WITH {ZONE_CTES}, step AS (SELECT s.* FROM step_trainer_landing s "
    "JOIN customer_trusted c ON s.serialnumber = c.serialnumber) "
    "SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a.x, a.y, a.z "
    'FROM step s JOIN accelerometer_trusted a ON s.sensorreadingtime = a."timestamp"'
)
OWNER_SCOPED_ALIGNMENT_SQL = (
    f"WITH {ZONE_CTES} SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a.x, a.y, a.z "
    "FROM step_trainer_landing s JOIN customers_curated c ON s.serialnumber = c.serialnumber "
    'JOIN accelerometer_trusted a ON c.email = a."user" AND s.sensorreadingtime = a."timestamp"'
)
DEVICE_CONSENT_CUTOFF_SQL = (
    f"WITH {ZONE_CTES} SELECT s.* FROM step_trainer_landing s JOIN customers_curated c "
    "ON s.serialnumber = c.serialnumber AND s.sensorreadingtime >= c.sharewithresearchasofdate"
)
ALIGN_NEAREST_READINGS_SQL = f"""
WITH {ZONE_CTES},
o AS (SELECT DISTINCT serialnumber, email FROM customers_curated),
p AS (SELECT DISTINCT o.serialnumber, a."timestamp" AS t, a.x, a.y, a.z FROM accelerometer_trusted a JOIN o ON o.email = a."user"),
d AS (SELECT DISTINCT serialnumber, sensorreadingtime AS s FROM step_trainer_landing),
m AS (SELECT d.serialnumber, d.s, arg_min(p.t, (abs(p.t - d.s), p.t)) AS t
      FROM d JOIN p ON d.serialnumber = p.serialnumber AND p.t BETWEEN d.s - 500 AND d.s + 500 GROUP BY d.serialnumber, d.s)
SELECT r.sensorreadingtime, r.serialnumber, r.distancefromobject, p.x, p.y, p.z, m.t - m.s AS offset_ms
FROM step_trainer_landing r JOIN m ON r.serialnumber = m.serialnumber AND r.sensorreadingtime = m.s
JOIN p ON p.serialnumber = m.serialnumber AND p.t = m.t
"""
