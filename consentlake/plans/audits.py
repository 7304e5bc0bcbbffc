"""Audit and check jobs over a landing folder.

Each job composes the zone rules in memory (nothing is stored) and returns a
report.  Checks that must stop a run evaluate their small report and raise
``CheckFailed`` after listing every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.operators import audits as a
from consentlake.operators import checks as c
from consentlake.operators import zones as z
from consentlake.plans.zones import JOB_ORDER, ZONE_CTES, Zones, build_zones, run_jobs, stored_zones
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import LandingFeeds, read_landing


ZONES_CONF = "consentlake.audit.zones"


def _inputs(spark: SparkSession, landing: str) -> tuple[LandingFeeds, Zones]:
    """The landing feeds and the zone tables an audit reads.

    By default the zones are composed from the landing feeds in the same plan.
    With ``consentlake.audit.zones`` set to ``stored`` they are the tables the
    last run stored in the lake, so auditing a finished run does not recompute
    its joins.
    """
    feeds = read_landing(spark, landing)
    if spark.conf.get(ZONES_CONF, "composed") == "stored":
        return feeds, stored_zones(Lake.for_source(spark, landing))
    return feeds, build_zones(feeds)


def audit_pre_consent(spark: SparkSession, landing: str) -> DataFrame:
    """Readings of consenting customers taken before their consent instant."""
    feeds, zones = _inputs(spark, landing)
    return z.pre_consent_readings(feeds.accelerometer, zones.customer_trusted)


def audit_inactive_customers(spark: SparkSession, landing: str) -> DataFrame:
    """Trusted records left out of the curated zone for lack of a usable reading."""
    _, zones = _inputs(spark, landing)
    return z.inactive_customers(zones.customer_trusted, zones.accelerometer_trusted)


def audit_gate_loss(spark: SparkSession, landing: str) -> DataFrame:
    """Device readings the curated gate drops but the trusted gate would keep."""
    feeds, zones = _inputs(spark, landing)
    return a.gate_loss(feeds.step_trainer, zones.customer_trusted, zones.customers_curated,
                       zones.accelerometer_trusted)


def audit_reused_serials(spark: SparkSession, landing: str) -> DataFrame:
    """Serials the website put on records of several accounts."""
    return a.reused_serials(read_landing(spark, landing).customer)


def audit_join_fanout(spark: SparkSession, landing: str) -> DataFrame:
    """Predicted size of the alignment join from per-instant counts."""
    _, zones = _inputs(spark, landing)
    return a.join_fanout(zones.step_trainer_trusted, zones.accelerometer_trusted)


def audit_bad_birthdays(spark: SparkSession, landing: str) -> DataFrame:
    """Records whose birthday is not a date in 1900-01-01 .. 2024-12-31."""
    return a.bad_birthdays(read_landing(spark, landing).customer)


def readings_at_consent(spark: SparkSession, landing: str) -> DataFrame:
    """Reading/consent pairs on the inclusive boundary of the cut-off."""
    feeds, zones = _inputs(spark, landing)
    return a.readings_at_consent(feeds.accelerometer, zones.customer_trusted)


def audit_repeated_emails(spark: SparkSession, landing: str) -> DataFrame:
    """Emails on several customer records and whether their consents disagree."""
    return a.repeated_emails(read_landing(spark, landing).customer)


def audit_case_mismatched_users(spark: SparkSession, landing: str) -> DataFrame:
    """Phone users lost to the exact join only by case or surrounding spaces."""
    feeds = read_landing(spark, landing)
    return a.case_mismatched_users(feeds.accelerometer, feeds.customer)


def audit_orphan_readings(spark: SparkSession, landing: str) -> DataFrame:
    """Phone users with no customer record at all."""
    feeds = read_landing(spark, landing)
    return a.orphan_readings(feeds.accelerometer, feeds.customer)


def audit_unknown_serials(spark: SparkSession, landing: str) -> DataFrame:
    """Device serials on no customer record."""
    feeds = read_landing(spark, landing)
    return a.unknown_serials(feeds.step_trainer, feeds.customer)


def duplicate_readings_report(spark: SparkSession, landing: str) -> DataFrame:
    """Exact repeated rows in each landing feed."""
    feeds = read_landing(spark, landing)
    return (
        a.duplicates(feeds.customer, "customer_landing")
        .unionByName(a.duplicates(feeds.accelerometer, "accelerometer_landing"))
        .unionByName(a.duplicates(feeds.step_trainer, "step_trainer_landing"))
    )


def audit_device_pre_consent(spark: SparkSession, landing: str) -> DataFrame:
    """Trusted device readings taken before the consent of their gating record."""
    feeds, zones = _inputs(spark, landing)
    return z.device_gate_with_cutoff(feeds.step_trainer, zones.customers_curated, before=True)


def audit_cross_owner_pairs(spark: SparkSession, landing: str) -> DataFrame:
    """Training pairs joining a device to someone else's phone, per serial."""
    _, zones = _inputs(spark, landing)
    return a.cross_owner_pairs(zones.step_trainer_trusted, zones.accelerometer_trusted, zones.customers_curated)


def pseudonymity_audit(spark: SparkSession, landing: str) -> DataFrame:
    """How many accounts each training serial links back to."""
    feeds, zones = _inputs(spark, landing)
    return a.pseudonymity(zones.step_trainer_trusted, zones.accelerometer_trusted, zones.customers_curated,
                          feeds.customer)


def alignment_hot_instants(spark: SparkSession, landing: str) -> DataFrame:
    """The 20 instants contributing most rows to the alignment join."""
    _, zones = _inputs(spark, landing)
    return a.hot_instants(zones.step_trainer_trusted, zones.accelerometer_trusted, k=20)


def consent_coverage_per_customer(spark: SparkSession, landing: str) -> DataFrame:
    """Per consenting email, readings before and after its earliest consent."""
    feeds, zones = _inputs(spark, landing)
    return a.consent_coverage(zones.customer_trusted, feeds.accelerometer, feeds.step_trainer)


def training_rows_per_device(spark: SparkSession, landing: str) -> DataFrame:
    """Training-table summary per device serial."""
    _, zones = _inputs(spark, landing)
    return a.training_rows_per_device(zones.step_trainer_trusted, zones.accelerometer_trusted)


def estimate_alignment_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Training-table size from per-instant counts, without running the join."""
    _, zones = _inputs(spark, landing)
    return a.estimate_alignment_rows(zones.step_trainer_trusted, zones.accelerometer_trusted)


def audit_null_keys(spark: SparkSession, landing: str) -> DataFrame:
    """NULLs in each join and consent column of the landing feeds."""
    feeds = read_landing(spark, landing)
    return a.null_keys(feeds.customer, feeds.accelerometer, feeds.step_trainer)


def rule_drop_report(spark: SparkSession, landing: str) -> DataFrame:
    """Rows in, out and dropped for each of the five zone rules."""
    feeds = read_landing(spark, landing)
    return a.rule_drops(feeds.customer, feeds.accelerometer, feeds.step_trainer)


def audit_withdrawn_consent(spark: SparkSession, landing: str) -> DataFrame:
    """Accounts whose latest record dropped consent, and the readings still kept."""
    feeds, zones = _inputs(spark, landing)
    return a.withdrawn_consent(feeds.customer, zones.accelerometer_trusted)


def alignment_coverage_per_device(spark: SparkSession, landing: str) -> DataFrame:
    """Per trusted device: readings that align with any phone, and with an owner's."""
    _, zones = _inputs(spark, landing)
    return a.alignment_coverage(zones.step_trainer_trusted, zones.customers_curated, zones.accelerometer_trusted)


def audit_readings_before_registration(spark: SparkSession, landing: str) -> DataFrame:
    """Phone readings dated before their account was registered (clock resets)."""
    feeds = read_landing(spark, landing)
    return a.readings_before_registration(feeds.accelerometer, feeds.customer)


def consent_cutoff_drop_reasons(spark: SparkSession, landing: str) -> DataFrame:
    """Phone readings per reason job 2 keeps or drops them."""
    feeds = read_landing(spark, landing)
    return a.consent_cutoff_reasons(feeds.accelerometer, feeds.customer)


def device_gate_drop_reasons(spark: SparkSession, landing: str) -> DataFrame:
    """Device readings per reason job 4 keeps or drops them."""
    feeds, zones = _inputs(spark, landing)
    return a.device_gate_reasons(feeds.step_trainer, feeds.customer, zones.customers_curated)


# --- checks ------------------------------------------------------------------


def all_tables(feeds: LandingFeeds, zones: Zones) -> dict[str, DataFrame]:
    """The eight landing and zone tables by name."""
    return {
        "customer_landing": feeds.customer,
        "accelerometer_landing": feeds.accelerometer,
        "step_trainer_landing": feeds.step_trainer,
        "customer_trusted": zones.customer_trusted,
        "accelerometer_trusted": zones.accelerometer_trusted,
        "customers_curated": zones.customers_curated,
        "step_trainer_trusted": zones.step_trainer_trusted,
        "machine_learning_curated": zones.machine_learning_curated,
    }


def _counts(feeds: LandingFeeds, zones: Zones) -> DataFrame:
    # The training table is counted from per-instant counts, not by running the join.
    tables = {k: v for k, v in all_tables(feeds, zones).items() if k != "machine_learning_curated"}
    counts = c.table_row_counts(tables)
    ml = a.instant_pairs(zones.step_trainer_trusted, zones.accelerometer_trusted).agg(
        F.lit("machine_learning_curated").alias("table_name"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return counts.unionByName(ml)


def table_row_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Row counts of the three landing and five zone tables."""
    return _counts(*_inputs(spark, landing))


def predicted_counts(feeds: LandingFeeds) -> DataFrame:
    """Zone table sizes predicted by a second, aggregate-only evaluation.

    Each zone's size is derived from grouped counts (consent groups per email,
    distinct users, serial multiplicities, per-instant products) rather than
    from the zone joins, so comparing it with the jobs' own outputs is an
    independent replay of every rule.
    """
    cust = feeds.customer
    trusted = cust.where(cust[z.CONSENT].isNotNull())
    consent_groups = (
        trusted.where(trusted["email"].isNotNull())
        .groupBy(trusted["email"].alias("_e"), trusted[z.CONSENT].alias("_c"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    acc = feeds.accelerometer
    per_reading = acc.join(consent_groups, (acc["user"] == consent_groups["_e"]) & (acc["timestamp"] >= consent_groups["_c"]))
    acc_trusted_n = per_reading.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"))
    users = per_reading.select(F.col("_e").alias("_u")).distinct()
    curated = trusted.join(users, trusted["email"] == users["_u"], "left_semi").distinct()
    serial_n = curated.where(curated["serialnumber"].isNotNull()).groupBy(
        curated["serialnumber"].alias("_s")
    ).agg(F.count(F.lit(1)).alias("_m"))
    st = feeds.step_trainer
    device = st.join(serial_n, st["serialnumber"] == serial_n["_s"])
    device_t = device.where(device["sensorreadingtime"].isNotNull()).groupBy(
        device["sensorreadingtime"].alias("instant")
    ).agg(F.sum("_m").alias("_d"))
    phone_t = (
        per_reading.where(F.col("timestamp").isNotNull())
        .groupBy(F.col("timestamp").alias("instant"))
        .agg(F.sum("_n").alias("_p"))
    )
    training = device_t.join(phone_t, "instant").agg(
        F.coalesce(F.sum(a.exact_product("_d", "_p")), F.lit(0)))

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("rows"))

    return (
        named(cust.agg(F.count(F.lit(1))), "customer_landing")
        .unionByName(named(acc.agg(F.count(F.lit(1))), "accelerometer_landing"))
        .unionByName(named(st.agg(F.count(F.lit(1))), "step_trainer_landing"))
        .unionByName(named(cust.agg(F.count_if(cust[z.CONSENT].isNotNull())), "customer_trusted"))
        .unionByName(named(acc_trusted_n, "accelerometer_trusted"))
        .unionByName(named(curated.agg(F.count(F.lit(1))), "customers_curated"))
        .unionByName(named(device.agg(F.coalesce(F.sum("_m"), F.lit(0))), "step_trainer_trusted"))
        .unionByName(named(training, "machine_learning_curated"))
    )


def stored_row_counts(lake: Lake, feeds: LandingFeeds, expected: dict[str, int] | None = None) -> DataFrame:
    """Expected against actual row counts per table; fails the run on a mismatch.

    The zone tables are counted as they are stored. Without an explicit ``expected`` map,
    the expectations are the counts of ``predicted_counts``, an independent replay of the
    zone rules over the landing feeds.
    """
    actual = c.table_row_counts(all_tables(feeds, stored_zones(lake)))
    if expected is None:
        expected = {r["table_name"]: r["rows"] for r in predicted_counts(feeds).collect()}
    return c.enforce(c.row_count_contract(actual, expected))


def row_count_contract(spark: SparkSession, landing: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Hold the row counts of the landing feeds and the stored zone tables against expected
    ones. If no run has stored the zone tables yet, they are stored first."""
    feeds, lake = read_landing(spark, landing), Lake.for_source(spark, landing)
    if not all(map(lake.exists, JOB_ORDER)):
        run_jobs(lake, feeds)
    return stored_row_counts(lake, feeds, expected)


def forbidden_columns(spark: SparkSession, landing: str) -> DataFrame:
    """Identifier columns (user, email) per landing and zone table; fails the run if
    the training table has one."""
    tables = all_tables(*_inputs(spark, landing))
    c.refuse_identifiers(tables["machine_learning_curated"], "machine_learning_curated")
    return c.forbidden_columns(spark, tables)


def consent_not_null_check(spark: SparkSession, landing: str) -> DataFrame:
    """No trusted record lacks a consent instant; fails the run otherwise."""
    _, zones = _inputs(spark, landing)
    return c.enforce(c.consent_not_null(zones.customer_trusted))


def missing_consent_count(spark: SparkSession, landing: str) -> DataFrame:
    """Customer records with no research consent."""
    cust = read_landing(spark, landing).customer
    return cust.agg(F.count_if(cust[z.CONSENT].isNull()).alias("missing_consent"))


def customers_without_consent(spark: SparkSession, landing: str) -> DataFrame:
    """The customer records with no research consent, all columns."""
    return z.lacking_consent(read_landing(spark, landing).customer)


def preview_rows(spark: SparkSession, landing: str, n: int = 10) -> DataFrame:
    """A quick look at ``n`` customer records, in no defined order."""
    return read_landing(spark, landing).customer.limit(n)


def consenting_emails(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct emails of the trusted records: the consent gate's key set."""
    _, zones = _inputs(spark, landing)
    t = zones.customer_trusted
    return t.select(t["email"]).where(t["email"].isNotNull()).distinct()


# --- reference SQL (DuckDB) --------------------------------------------------

_CT = "ct AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL)"

AUDIT_PRE_CONSENT_SQL = (
    f'WITH {_CT} SELECT a."user", a."timestamp", a.x, a.y, a.z, c.sharewithresearchasofdate AS consent_at '
    'FROM accelerometer_landing a JOIN ct c ON a."user" = c.email AND a."timestamp" < c.sharewithresearchasofdate'
)
AUDIT_INACTIVE_CUSTOMERS_SQL = (
    f"WITH {ZONE_CTES} SELECT DISTINCT c.* FROM customer_trusted c "
    'WHERE NOT EXISTS (SELECT 1 FROM accelerometer_trusted a WHERE a."user" = c.email)'
)
AUDIT_GATE_LOSS_SQL = (
    f"WITH {ZONE_CTES} SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, "
    'EXISTS (SELECT 1 FROM accelerometer_trusted a WHERE a."timestamp" = s.sensorreadingtime) AS would_align '
    "FROM step_trainer_landing s "
    "WHERE EXISTS (SELECT 1 FROM customer_trusted c WHERE c.serialnumber = s.serialnumber) "
    "AND NOT EXISTS (SELECT 1 FROM customers_curated c WHERE c.serialnumber = s.serialnumber)"
)
AUDIT_REUSED_SERIALS_SQL = (
    "SELECT serialnumber, COUNT(DISTINCT email) AS accounts, COUNT(*) AS records FROM customer_landing "
    "WHERE serialnumber IS NOT NULL GROUP BY serialnumber HAVING COUNT(DISTINCT email) >= 2"
)
AUDIT_JOIN_FANOUT_SQL = (
    f"WITH {ZONE_CTES}, "
    "l AS (SELECT sensorreadingtime AS t, COUNT(*) AS n FROM step_trainer_trusted "
    "WHERE sensorreadingtime IS NOT NULL GROUP BY 1), "
    'r AS (SELECT "timestamp" AS t, COUNT(*) AS n FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL GROUP BY 1), '
    "m AS (SELECT l.n * r.n AS p FROM l JOIN r USING (t)) "
    "SELECT (SELECT COUNT(*) FROM step_trainer_trusted) AS left_rows, "
    "(SELECT COUNT(*) FROM accelerometer_trusted) AS right_rows, "
    "(SELECT COUNT(*) FROM m) AS matched_instants, (SELECT COALESCE(SUM(p), 0) FROM m) AS output_rows, "
    "(SELECT COALESCE(MAX(p), 0) FROM m) AS max_pairs"
)
AUDIT_BAD_BIRTHDAYS_SQL = (
    "SELECT email, birthday, reason FROM (SELECT email, birthday, "
    "CASE WHEN NOT regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "OR try_strptime(birthday, '%Y-%m-%d') IS NULL THEN 'unparseable' "
    "WHEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) < DATE '1900-01-01' "
    "OR CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) > DATE '2024-12-31' THEN 'out_of_range' END AS reason "
    "FROM customer_landing WHERE birthday IS NOT NULL) WHERE reason IS NOT NULL"
)
READINGS_AT_CONSENT_SQL = (
    f"WITH {_CT} SELECT "
    '(SELECT COUNT(*) FROM accelerometer_landing a JOIN ct c ON a."user" = c.email '
    'AND a."timestamp" = c.sharewithresearchasofdate) AS pairs, '
    "(SELECT COUNT(*) FROM accelerometer_landing a WHERE EXISTS (SELECT 1 FROM ct c "
    'WHERE a."user" = c.email AND a."timestamp" = c.sharewithresearchasofdate)) AS readings'
)
AUDIT_REPEATED_EMAILS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM customer_landing WHERE email IS NOT NULL) "
    "SELECT c.email, COUNT(*) AS records, (SELECT COUNT(*) FROM d WHERE d.email = c.email) AS distinct_records, "
    "COUNT(DISTINCT sharewithresearchasofdate) + MAX(CASE WHEN sharewithresearchasofdate IS NULL THEN 1 ELSE 0 END) "
    "AS consent_values FROM customer_landing c WHERE c.email IS NOT NULL GROUP BY c.email HAVING COUNT(*) > 1"
)
AUDIT_CASE_MISMATCHED_USERS_SQL = (
    "WITH e AS (SELECT DISTINCT email FROM customer_landing WHERE email IS NOT NULL), "
    'u AS (SELECT "user", COUNT(*) AS readings FROM accelerometer_landing WHERE "user" IS NOT NULL GROUP BY 1), '
    'm AS (SELECT u."user", u.readings, (SELECT COUNT(*) FROM e '
    "WHERE lower(trim(e.email, ' \t\r\n')) = lower(trim(u.\"user\", ' \t\r\n'))) AS matched_emails FROM u "
    'WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.email = u."user")) '
    "SELECT * FROM m WHERE matched_emails > 0"
)
AUDIT_ORPHAN_READINGS_SQL = (
    'SELECT "user", COUNT(*) AS readings, MIN("timestamp") AS first_reading, MAX("timestamp") AS last_reading '
    'FROM accelerometer_landing a WHERE "user" IS NOT NULL '
    'AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a."user") GROUP BY 1'
)
AUDIT_UNKNOWN_SERIALS_SQL = (
    "SELECT serialnumber, COUNT(*) AS readings, MIN(sensorreadingtime) AS first_reading, "
    "MAX(sensorreadingtime) AS last_reading FROM step_trainer_landing s WHERE serialnumber IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.serialnumber = s.serialnumber) GROUP BY 1"
)
DUPLICATE_READINGS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows, "
    f"MAX(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL)"
    for t in ("customer_landing", "accelerometer_landing", "step_trainer_landing")
)
AUDIT_DEVICE_PRE_CONSENT_SQL = (
    f"WITH {ZONE_CTES} SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, "
    "c.sharewithresearchasofdate AS consent_at FROM step_trainer_landing s JOIN customers_curated c "
    "ON s.serialnumber = c.serialnumber AND s.sensorreadingtime < c.sharewithresearchasofdate"
)
AUDIT_CROSS_OWNER_PAIRS_SQL = (
    f"WITH {ZONE_CTES}, pairs AS (SELECT s.serialnumber, a.\"user\" AS u, EXISTS (SELECT 1 FROM customers_curated c "
    'WHERE c.serialnumber = s.serialnumber AND c.email = a."user") AS owner '
    'FROM step_trainer_trusted s JOIN accelerometer_trusted a ON s.sensorreadingtime = a."timestamp") '
    "SELECT serialnumber, COUNT(*) AS pairs, COUNT(*) FILTER (WHERE NOT owner) AS cross_owner_pairs, "
    "COUNT(DISTINCT u) FILTER (WHERE NOT owner) AS phone_users FROM pairs GROUP BY 1 "
    "HAVING COUNT(*) FILTER (WHERE NOT owner) > 0"
)
PSEUDONYMITY_AUDIT_SQL = (
    f"WITH {ZONE_CTES}, t AS (SELECT m.serialnumber, COUNT(*) AS training_rows, "
    "(SELECT COUNT(DISTINCT email) FROM customer_landing c WHERE c.serialnumber = m.serialnumber) AS landing_accounts, "
    "(SELECT COUNT(DISTINCT email) FROM customers_curated c WHERE c.serialnumber = m.serialnumber) "
    "AS curated_accounts FROM machine_learning_curated m GROUP BY 1) "
    "SELECT *, landing_accounts = 1 AS relinkable FROM t"
)
ALIGNMENT_HOT_INSTANTS_SQL = (
    f"WITH {ZONE_CTES}, "
    "d AS (SELECT sensorreadingtime AS t, COUNT(*) AS n FROM step_trainer_trusted "
    "WHERE sensorreadingtime IS NOT NULL GROUP BY 1), "
    'p AS (SELECT "timestamp" AS t, COUNT(*) AS n FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL GROUP BY 1), '
    "j AS (SELECT t AS instant, d.n AS device_rows, p.n AS phone_rows, d.n * p.n AS pairs FROM d JOIN p USING (t)) "
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY pairs DESC, instant) AS INTEGER) AS rank, instant, device_rows, "
    "phone_rows, pairs FROM j ORDER BY pairs DESC, instant LIMIT 20"
)
CONSENT_COVERAGE_PER_CUSTOMER_SQL = (
    f"WITH {_CT}, e AS (SELECT email, MIN(sharewithresearchasofdate) AS consent_at FROM ct "
    "WHERE email IS NOT NULL GROUP BY 1), "
    "dv AS (SELECT DISTINCT email, serialnumber FROM ct WHERE email IS NOT NULL AND serialnumber IS NOT NULL) "
    "SELECT e.email, e.consent_at, "
    '(SELECT COUNT(*) FROM accelerometer_landing a WHERE a."user" = e.email AND a."timestamp" >= e.consent_at) '
    "AS phone_after, "
    '(SELECT COUNT(*) FROM accelerometer_landing a WHERE a."user" = e.email AND a."timestamp" < e.consent_at) '
    "AS phone_before, (SELECT COUNT(*) FROM dv WHERE dv.email = e.email) AS devices, "
    "(SELECT COUNT(*) FROM step_trainer_landing s JOIN dv ON s.serialnumber = dv.serialnumber "
    "WHERE dv.email = e.email AND s.sensorreadingtime >= e.consent_at) AS device_after, "
    "(SELECT COUNT(*) FROM step_trainer_landing s JOIN dv ON s.serialnumber = dv.serialnumber "
    "WHERE dv.email = e.email AND s.sensorreadingtime < e.consent_at) AS device_before FROM e"
)
TRAINING_ROWS_PER_DEVICE_SQL = (
    f"WITH {ZONE_CTES} SELECT serialnumber, COUNT(*) AS rows, COUNT(DISTINCT sensorreadingtime) AS instants, "
    "MIN(sensorreadingtime) AS first_instant, MAX(sensorreadingtime) AS last_instant, "
    "AVG(distancefromobject) AS mean_distance FROM machine_learning_curated GROUP BY 1"
)
AUDIT_NULL_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, COUNT(*) AS rows, "
    f'COUNT(*) FILTER (WHERE "{col}" IS NULL) AS null_rows FROM {t}'
    for t, col in [
        ("customer_landing", "email"), ("customer_landing", "serialnumber"),
        ("customer_landing", "sharewithresearchasofdate"), ("accelerometer_landing", "user"),
        ("accelerometer_landing", "timestamp"), ("step_trainer_landing", "serialnumber"),
        ("step_trainer_landing", "sensorreadingtime"),
    ]
)
RULE_DROP_REPORT_SQL = (
    f"WITH {ZONE_CTES} "
    "SELECT 'consent_present' AS rule, 'customer_landing' AS input_table, 'customer_trusted' AS output_table, "
    "(SELECT COUNT(*) FROM customer_landing) AS rows_in, (SELECT COUNT(*) FROM customer_trusted) AS rows_out, "
    "(SELECT COUNT(*) FROM customer_landing WHERE sharewithresearchasofdate IS NULL) AS rows_dropped "
    "UNION ALL SELECT 'consent_cutoff', 'accelerometer_landing', 'accelerometer_trusted', "
    "(SELECT COUNT(*) FROM accelerometer_landing), (SELECT COUNT(*) FROM accelerometer_trusted), "
    "(SELECT COUNT(*) FROM accelerometer_landing a WHERE NOT EXISTS (SELECT 1 FROM customer_trusted c "
    'WHERE c.email = a."user" AND a."timestamp" >= c.sharewithresearchasofdate)) '
    "UNION ALL SELECT 'active_customer', 'customer_trusted', 'customers_curated', "
    "(SELECT COUNT(*) FROM customer_trusted), (SELECT COUNT(*) FROM customers_curated), "
    "(SELECT COUNT(*) FROM customer_trusted c WHERE NOT EXISTS (SELECT 1 FROM accelerometer_trusted a "
    'WHERE a."user" = c.email)) '
    "UNION ALL SELECT 'device_gate', 'step_trainer_landing', 'step_trainer_trusted', "
    "(SELECT COUNT(*) FROM step_trainer_landing), (SELECT COUNT(*) FROM step_trainer_trusted), "
    "(SELECT COUNT(*) FROM step_trainer_landing s WHERE NOT EXISTS (SELECT 1 FROM customers_curated c "
    "WHERE c.serialnumber = s.serialnumber)) "
    "UNION ALL SELECT 'time_alignment', 'step_trainer_trusted', 'machine_learning_curated', "
    "(SELECT COUNT(*) FROM step_trainer_trusted), (SELECT COUNT(*) FROM machine_learning_curated), "
    "(SELECT COUNT(*) FROM step_trainer_trusted s WHERE NOT EXISTS (SELECT 1 FROM accelerometer_trusted a "
    'WHERE a."timestamp" = s.sensorreadingtime))'
)
TABLE_ROW_COUNTS_SQL = f"WITH {ZONE_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in ("customer_landing", "accelerometer_landing", "step_trainer_landing", "customer_trusted",
              "accelerometer_trusted", "customers_curated", "step_trainer_trusted", "machine_learning_curated")
)
MISSING_CONSENT_COUNT_SQL = (
    "SELECT COUNT(*) AS missing_consent FROM customer_landing WHERE sharewithresearchasofdate IS NULL"
)
CUSTOMERS_WITHOUT_CONSENT_SQL = "SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NULL"
CONSENTING_EMAILS_SQL = (
    "SELECT DISTINCT email FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL AND email IS NOT NULL"
)
CONSENT_NOT_NULL_CHECK_SQL = (
    f"WITH {_CT} SELECT COUNT(*) AS checked, COUNT(*) FILTER (WHERE sharewithresearchasofdate IS NULL) "
    "AS violations, CASE WHEN COUNT(*) FILTER (WHERE sharewithresearchasofdate IS NULL) = 0 THEN 'PASS' "
    "ELSE 'FAIL' END AS status FROM ct"
)
AUDIT_WITHDRAWN_CONSENT_SQL = (
    f"WITH {ZONE_CTES}, c AS (SELECT * FROM customer_landing WHERE email IS NOT NULL), "
    "m AS (SELECT email, MAX(lastupdatedate) AS m FROM c GROUP BY email), "
    "t AS (SELECT c.email, (c.lastupdatedate IS NOT DISTINCT FROM m.m) AS latest, "
    "c.sharewithresearchasofdate IS NOT NULL AS consents FROM c JOIN m ON c.email = m.email), "
    "e AS (SELECT email, COUNT(*) FILTER (WHERE NOT latest AND consents) AS consenting_records, "
    "COUNT(*) FILTER (WHERE latest AND consents) AS latest_consenting FROM t GROUP BY email) "
    "SELECT e.email, e.consenting_records, "
    '(SELECT COUNT(*) FROM accelerometer_trusted a WHERE a."user" = e.email) AS trusted_readings '
    "FROM e WHERE consenting_records > 0 AND latest_consenting = 0"
)
ALIGNMENT_COVERAGE_PER_DEVICE_SQL = (
    f"WITH {ZONE_CTES} SELECT s.serialnumber, COUNT(*) AS readings, "
    'COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM accelerometer_trusted a WHERE a."timestamp" = s.sensorreadingtime)) '
    "AS any_aligned, COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM customers_curated c JOIN accelerometer_trusted a "
    'ON a."user" = c.email WHERE c.serialnumber = s.serialnumber AND a."timestamp" = s.sensorreadingtime)) '
    "AS owner_aligned FROM step_trainer_trusted s WHERE s.serialnumber IS NOT NULL GROUP BY s.serialnumber"
)
AUDIT_READINGS_BEFORE_REGISTRATION_SQL = (
    "WITH f AS (SELECT email, MIN(registrationdate) AS registered_at FROM customer_landing "
    "WHERE email IS NOT NULL AND registrationdate IS NOT NULL GROUP BY email) "
    'SELECT a."user", f.registered_at, COUNT(*) AS readings, MIN(a."timestamp") AS earliest_reading '
    'FROM accelerometer_landing a JOIN f ON a."user" = f.email AND a."timestamp" < f.registered_at '
    'GROUP BY a."user", f.registered_at'
)
CONSENT_CUTOFF_DROP_REASONS_SQL = (
    "WITH e AS (SELECT email, MIN(sharewithresearchasofdate) AS fc FROM customer_landing "
    "WHERE email IS NOT NULL GROUP BY email) "
    "SELECT CASE WHEN a.\"user\" IS NULL THEN 'null_user' WHEN e.email IS NULL THEN 'unknown_user' "
    "WHEN e.fc IS NULL THEN 'no_consent' WHEN a.\"timestamp\" IS NULL THEN 'null_timestamp' "
    "WHEN a.\"timestamp\" < e.fc THEN 'before_consent' ELSE 'kept' END AS reason, COUNT(*) AS readings "
    'FROM accelerometer_landing a LEFT JOIN e ON a."user" = e.email GROUP BY 1'
)
DEVICE_GATE_DROP_REASONS_SQL = (
    f"WITH {ZONE_CTES} SELECT CASE WHEN s.serialnumber IS NULL THEN 'null_serial' "
    "WHEN NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.serialnumber = s.serialnumber) THEN 'unknown_serial' "
    "WHEN NOT EXISTS (SELECT 1 FROM customers_curated c WHERE c.serialnumber = s.serialnumber) THEN 'not_curated' "
    "ELSE 'kept' END AS reason, COUNT(*) AS readings FROM step_trainer_landing s GROUP BY 1"
)
