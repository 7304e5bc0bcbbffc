"""Audits: what each rule drops, where keys are dirty, and how the alignment
join fans out.

Every audit aggregates before it joins.  Per-instant and per-key counts stand
in for the readings themselves wherever the answer is a count, so an audit of
the time-alignment join costs two group-bys instead of the join's fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlake.functions.dates import DAY, is_calendar_date
from consentlake.functions.keys import normal_key
from consentlake.operators import zones as z
from consentlake.operators.meetings import shared_instants
from consentlake.schemas import CUSTOMER_COLUMNS


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def exact_product(a, b):
    """Product of two 64-bit counts, which may need more than 64 bits.

    Sums and orders of such products stay exact; one that doesn't fit its output column
    fails the job rather than turn into NULL or 0.
    """
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    return wide(a) * wide(b)


def instant_counts(df: DataFrame, time_col: str, name: str) -> DataFrame:
    """Rows per non-NULL instant, partially aggregated before the shuffle."""
    return (
        df.where(df[time_col].isNotNull())
        .groupBy(df[time_col].alias("instant"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def instant_pairs(device: DataFrame, phone: DataFrame) -> DataFrame:
    """Instants present on both sides of the alignment join, with the two
    sides' row counts and their product (the rows the join emits there)."""
    d = instant_counts(device, "sensorreadingtime", "device_rows")
    p = instant_counts(phone, "timestamp", "phone_rows")
    return d.join(p, "instant").withColumn("pairs", exact_product("device_rows", "phone_rows"))


def join_fanout(device: DataFrame, phone: DataFrame) -> DataFrame:
    """One row predicting the alignment join's size from per-instant counts.

    A full outer join of the two count tables gives both sides' totals (NULL
    instants included) and the matched statistics in a single aggregate.
    """
    d = device.groupBy(device["sensorreadingtime"].alias("instant")).agg(F.count(F.lit(1)).alias("l"))
    p = phone.groupBy(phone["timestamp"].alias("instant")).agg(F.count(F.lit(1)).alias("r"))
    both = d.join(p, d["instant"] == p["instant"], "full_outer")
    matched = both["l"].isNotNull() & both["r"].isNotNull()
    product = F.when(matched, exact_product(both["l"], both["r"]))
    return both.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.count(product).alias("matched_instants"),
        F.coalesce(F.sum(product), F.lit(0)).cast("bigint").alias("output_rows"),
        F.coalesce(F.max(product), F.lit(0)).cast("bigint").alias("max_pairs"),
    )


def estimate_alignment_rows(device: DataFrame, phone: DataFrame) -> DataFrame:
    """Size of the alignment join without running it.

    The sum over instants of the two sides' counts is exact, and costs two
    partial aggregations plus a join of the (much smaller) count tables.
    """
    pairs = instant_pairs(device, phone)
    product = F.col("device_rows").cast("double") * F.col("phone_rows").cast("double")
    return pairs.agg(F.coalesce(F.sum(product), F.lit(0.0)).alias("estimated_rows"))


def hot_instants(device: DataFrame, phone: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` instants contributing most alignment rows, ranked.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a merge, so only
    ``k`` rows ever meet in one task.
    """
    top = instant_pairs(device, phone).orderBy(F.desc("pairs"), F.asc("instant")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("pairs"), F.asc("instant")))
    return top.select(
        rank.cast("int").alias("rank"), "instant", "device_rows", "phone_rows", F.col("pairs").cast("bigint").alias("pairs")
    )


def reused_serials(customers: DataFrame) -> DataFrame:
    """Serials carried by records of two or more distinct emails."""
    c = customers.where(customers["serialnumber"].isNotNull())
    return (
        c.groupBy("serialnumber")
        .agg(F.countDistinct("email").alias("accounts"), F.count(F.lit(1)).alias("records"))
        .where(F.col("accounts") >= 2)
    )


def bad_birthdays(customers: DataFrame, lo: str = "1900-01-01", hi: str = "2024-12-31") -> DataFrame:
    """Records whose birthday text is not a usable date, with the reason.

    Valid ``YYYY-MM-DD`` text orders like the dates it names, so the range test
    compares text with the ISO bounds.
    """
    text = customers["birthday"]
    lo, hi = dt.date.fromisoformat(lo).isoformat(), dt.date.fromisoformat(hi).isoformat()
    reason = (
        F.when(~is_calendar_date(text), F.lit("unparseable"))
        .when((text < F.lit(lo)) | (text > F.lit(hi)), F.lit("out_of_range"))
    )
    return (
        customers.where(customers["birthday"].isNotNull())
        .select(customers["email"], customers["birthday"], reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def readings_at_consent(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Pairs whose reading instant equals the consent instant, and the readings
    in at least one such pair.

    Trusted records are first counted per (email, consent), so each reading
    meets at most one group and ``pairs`` is a sum of group sizes.
    """
    groups = (
        trusted.where(trusted["email"].isNotNull() & trusted[z.CONSENT].isNotNull())
        .groupBy(trusted["email"].alias("_e"), trusted[z.CONSENT].alias("_c"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    hits = readings.join(
        groups, (readings["user"] == groups["_e"]) & (readings["timestamp"] == groups["_c"]), "inner"
    )
    return hits.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("pairs"),
        F.count(F.lit(1)).alias("readings"),
    )


def repeated_emails(customers: DataFrame) -> DataFrame:
    """Emails on several records, and whether those records disagree.

    Records are first collapsed to distinct rows with a copy count, so the
    per-email step sees each distinct record once.
    """
    distinct_rows = (
        customers.where(customers["email"].isNotNull())
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        distinct_rows.groupBy("email")
        .agg(
            F.sum("_copies").cast("bigint").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
            (
                F.countDistinct(z.CONSENT)
                + F.max(F.col(z.CONSENT).isNull().cast("int"))
            ).cast("bigint").alias("consent_values"),
        )
        .where(F.col("records") > 1)
    )


def _per_key_readings(df: DataFrame, key: str, time_col: str, alias: str) -> DataFrame:
    return (
        df.where(df[key].isNotNull())
        .groupBy(df[key].alias(alias))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(time_col).alias("first_reading"),
            F.max(time_col).alias("last_reading"),
        )
    )


def orphan_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per phone user matching no customer email exactly: count and time span."""
    per_user = _per_key_readings(readings, "user", "timestamp", "user")
    emails = customers.select(customers["email"].alias("_email")).where(F.col("_email").isNotNull()).distinct()
    return per_user.join(emails, per_user["user"] == emails["_email"], "left_anti")


def unknown_serials(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per device serial matching no customer serial exactly: count and span."""
    per_serial = _per_key_readings(readings, "serialnumber", "sensorreadingtime", "serialnumber")
    serials = (
        customers.select(customers["serialnumber"].alias("_serial"))
        .where(F.col("_serial").isNotNull())
        .distinct()
    )
    return per_serial.join(serials, per_serial["serialnumber"] == serials["_serial"], "left_anti")


def case_mismatched_users(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Phone users with no exact customer email that would match once trimmed
    and lower-cased, with the number of customer emails they would match."""
    per_user = (
        readings.where(readings["user"].isNotNull())
        .groupBy(readings["user"].alias("user"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    emails = customers.select(customers["email"].alias("_email")).where(F.col("_email").isNotNull()).distinct()
    unmatched = per_user.join(emails, per_user["user"] == emails["_email"], "left_anti")
    by_normal = emails.groupBy(normal_key(F.col("_email")).alias("_norm")).agg(
        F.count(F.lit(1)).alias("matched_emails")
    )
    return unmatched.join(by_normal, normal_key(unmatched["user"]) == by_normal["_norm"], "inner").select(
        "user", "readings", "matched_emails"
    )


def null_keys(customers: DataFrame, accelerometer: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """NULL counts of every join and consent column of the landing feeds."""
    def per_table(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(df[f"`{c}`"].isNull()).alias(c) for c in columns],
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        return counts.selectExpr(
            f"'{table}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)",
            "_rows AS rows",
        ).select("table_name", "column_name", "rows", F.col("null_rows").cast("bigint"))

    return (
        per_table(customers, "customer_landing", ["email", "serialnumber", z.CONSENT])
        .unionByName(per_table(accelerometer, "accelerometer_landing", ["user", "timestamp"]))
        .unionByName(per_table(step_trainer, "step_trainer_landing", ["serialnumber", "sensorreadingtime"]))
    )


def duplicates(df: DataFrame, table: str) -> DataFrame:
    """Exact repeated rows of one table: totals, distinct rows, largest copy count.

    Rows are counted per distinct value first (partially aggregated, so a row
    copied a million times is one group per task before the shuffle).
    """
    copies = df.groupBy(*[df[f"`{c}`"] for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    totals = copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("max_copies"),
    )
    return totals.select(
        F.lit(table).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies",
    )


def gate_loss(step_trainer: DataFrame, trusted: DataFrame, curated: DataFrame,
              accelerometer_trusted: DataFrame) -> DataFrame:
    """Device readings the trusted gate keeps but the curated gate drops, with
    whether a trusted phone reading shares their instant."""
    serial = step_trainer["serialnumber"]
    t = trusted.select(trusted["serialnumber"].alias("_t")).where(F.col("_t").isNotNull()).distinct()
    c = curated.select(curated["serialnumber"].alias("_c")).where(F.col("_c").isNotNull()).distinct()
    lost = step_trainer.join(t, serial == t["_t"], "left_semi").join(c, serial == c["_c"], "left_anti")
    instants = (
        accelerometer_trusted.select(accelerometer_trusted["timestamp"].alias("_i"))
        .where(F.col("_i").isNotNull())
        .distinct()
    )
    flagged = lost.join(instants, lost["sensorreadingtime"] == instants["_i"], "left")
    return flagged.select(
        lost["sensorreadingtime"], lost["serialnumber"], lost["distancefromobject"],
        instants["_i"].isNotNull().alias("would_align"),
    )


def device_instants(device: DataFrame, phone: DataFrame) -> DataFrame:
    """Per (serial, instant) of the device side: its rows, distance sum and
    non-NULL distance count, joined to the phone rows at that instant."""
    d = (
        device.where(device["sensorreadingtime"].isNotNull())
        .groupBy(device["serialnumber"], device["sensorreadingtime"].alias("instant"))
        .agg(
            F.count(F.lit(1)).alias("d"),
            F.sum("distancefromobject").alias("dist_sum"),
            F.count("distancefromobject").alias("dist_n"),
        )
    )
    p = instant_counts(phone, "timestamp", "p")
    return d.join(p, "instant")


def training_rows_per_device(device: DataFrame, phone: DataFrame) -> DataFrame:
    """Per serial of the training table: rows, instants, span, mean distance.

    Computed from per-(serial, instant) counts: a serial's training rows at an
    instant are its device rows there times the phone rows there.
    """
    di = device_instants(device, phone)
    return di.groupBy("serialnumber").agg(
        F.sum(exact_product("d", "p")).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("instants"),
        F.min("instant").alias("first_instant"),
        F.max("instant").alias("last_instant"),
        # NULL, not a division error, for a device whose distances are all NULL.
        # Weighted in double: exact below 2**53, and never an overflow.
        F.try_divide(F.sum(F.col("dist_sum").cast("double") * F.col("p")),
                     F.sum(F.col("dist_n").cast("double") * F.col("p"))).alias("mean_distance"),
    )


def pseudonymity(device: DataFrame, phone: DataFrame, curated: DataFrame, landing: DataFrame) -> DataFrame:
    """Per training serial: training rows and the accounts it links back to."""
    per_serial = training_rows_per_device(device, phone).select(
        "serialnumber", F.col("rows").alias("training_rows")
    )

    def accounts(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(df["serialnumber"].isNotNull() & df["email"].isNotNull())
            .groupBy(df["serialnumber"].alias("_s"))
            .agg(F.countDistinct("email").alias(name))
        )

    la, ca = accounts(landing, "landing_accounts"), accounts(curated, "curated_accounts")
    out = per_serial.join(la, per_serial["serialnumber"] == la["_s"], "left").drop("_s")
    out = out.join(ca, out["serialnumber"] == ca["_s"], "left").drop("_s")
    return out.select(
        "serialnumber", "training_rows",
        F.coalesce("landing_accounts", F.lit(0)).cast("bigint").alias("landing_accounts"),
        F.coalesce("curated_accounts", F.lit(0)).cast("bigint").alias("curated_accounts"),
        (F.coalesce("landing_accounts", F.lit(0)) == 1).alias("relinkable"),
    )


def cross_owner_pairs(device: DataFrame, phone: DataFrame, curated: DataFrame) -> DataFrame:
    """Per serial: training pairs, pairs whose phone reading belongs to no
    curated owner of the device, and the distinct users behind those.

    All pairs come from counts per instant, the owners' pairs from a join on the few
    serials of each user, and the users from sets of members that meet.
    """
    d = (
        device.where(device["sensorreadingtime"].isNotNull())
        .groupBy("serialnumber", device["sensorreadingtime"].alias("instant")).agg(F.count(F.lit(1)).alias("d"))
    )
    owners = curated.select("serialnumber", F.col("email").alias("user")).dropna().distinct()
    owned = (
        phone.join(owners, "user").where(F.col("timestamp").isNotNull())
        .groupBy("serialnumber", F.col("timestamp").alias("instant")).agg(F.count(F.lit(1)).alias("p"))
    )
    total = lambda pairs, name: pairs.groupBy("serialnumber").agg(F.sum(exact_product("d", "p")).cast("bigint").alias(name))
    pairs = total(d.join(instant_counts(phone, "timestamp", "p"), "instant"), "pairs")
    own = total(d.join(owned, ["serialnumber", "instant"]), "own")
    met = shared_instants(device, "serialnumber", "sensorreadingtime", phone, "user", "timestamp")
    strangers = met.join(owners, ["serialnumber", "user"], "left_anti").groupBy("serialnumber").agg(F.count("*").alias("phone_users"))
    cross = (F.col("pairs") - F.coalesce("own", F.lit(0))).alias("cross_owner_pairs")
    return pairs.join(own, "serialnumber", "left").join(strangers, "serialnumber").select("serialnumber", "pairs", cross, "phone_users")


def consent_coverage(trusted: DataFrame, accelerometer: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """Per consenting email: readings before and after its earliest consent,
    on the phone and on the devices named by its trusted records."""
    t = trusted.where(trusted["email"].isNotNull())
    first = t.groupBy(t["email"].alias("email")).agg(F.min(z.CONSENT).alias("consent_at"))

    a = accelerometer.where(accelerometer["timestamp"].isNotNull())
    phone = a.join(first, a["user"] == first["email"], "inner").groupBy(first["email"].alias("_pe")).agg(
        F.count_if(a["timestamp"] >= first["consent_at"]).alias("phone_after"),
        F.count_if(a["timestamp"] < first["consent_at"]).alias("phone_before"),
    )

    owned = (
        t.where(t["serialnumber"].isNotNull())
        .select(t["email"].alias("_de"), t["serialnumber"].alias("_ds"))
        .distinct()
    )
    devices = owned.groupBy("_de").agg(F.count(F.lit(1)).alias("devices"))
    # A shared serial may have very many readings and owners. Owners therefore meet a
    # serial's days, and its instants only on the day of their consent.
    day = lambda instant: F.call_function("div", F.col(instant), F.lit(DAY))
    s = step_trainer.select(F.col("serialnumber").alias("_ds"), F.col("sensorreadingtime").alias("_st")).dropna()
    instants = s.groupBy("_ds", "_st").agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", day("_st"))
    days = instants.groupBy("_ds", "_day").agg(F.sum("_n").alias("_n"))
    owners = owned.join(first, owned["_de"] == first["email"]).select("_de", "_ds", "consent_at", day("consent_at").alias("_consent_day"))
    other_days = owners.join(days, "_ds").where("_day <> _consent_day").select("_de", "_n", (F.col("_day") > F.col("_consent_day")).alias("_after"))
    on_the_day = owners.withColumnRenamed("_consent_day", "_day").join(instants, ["_ds", "_day"]).select(
        "_de", "_n", (F.col("_st") >= F.col("consent_at")).alias("_after")
    )
    count = lambda after, name: F.sum(F.when(after, F.col("_n")).otherwise(0)).alias(name)
    dev = other_days.union(on_the_day).groupBy(F.col("_de").alias("_ve")).agg(
        count(F.col("_after"), "device_after"), count(~F.col("_after"), "device_before")
    )
    out = first.join(phone, first["email"] == phone["_pe"], "left")
    out = out.join(devices, out["email"] == devices["_de"], "left")
    out = out.join(dev, out["email"] == dev["_ve"], "left")
    zero = F.lit(0)
    return out.select(
        "email", "consent_at",
        F.coalesce("phone_after", zero).cast("bigint").alias("phone_after"),
        F.coalesce("phone_before", zero).cast("bigint").alias("phone_before"),
        F.coalesce("devices", zero).cast("bigint").alias("devices"),
        F.coalesce("device_after", zero).cast("bigint").alias("device_after"),
        F.coalesce("device_before", zero).cast("bigint").alias("device_before"),
    )


RULES = [
    ("consent_present", "customer_landing", "customer_trusted"),
    ("consent_cutoff", "accelerometer_landing", "accelerometer_trusted"),
    ("active_customer", "customer_trusted", "customers_curated"),
    ("device_gate", "step_trainer_landing", "step_trainer_trusted"),
    ("time_alignment", "step_trainer_trusted", "machine_learning_curated"),
]


def rule_drops(customer: DataFrame, accelerometer: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """Rows received, produced and dropped by each of the five zone rules.

    A dropped row is an input row that contributes to no output row; joins may
    make ``rows_out`` exceed ``rows_in - rows_dropped``.

    Every number comes from three left joins against pre-aggregated keys, never
    from the zone joins' own outputs: readings meet the consent groups (records
    per email and consent instant), device readings meet the serial
    multiplicities of the curated records, and per-instant device rows meet
    per-instant phone rows.  A row that meets no key is dropped; a matched key
    adds its record count to the rule's output.  The shared joins appear in
    several branches of one plan, where Spark reuses their exchanges.
    """
    trusted = customer.where(customer[z.CONSENT].isNotNull())
    groups = (
        trusted.where(trusted["email"].isNotNull())
        .groupBy(trusted["email"].alias("_e"), trusted[z.CONSENT].alias("_c"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    readings = accelerometer.join(
        groups, (accelerometer["user"] == groups["_e"]) & (accelerometer["timestamp"] >= groups["_c"]), "left"
    )
    matched = readings["_n"].isNotNull()
    users = readings.where(matched).select(F.col("_e").alias("_u")).distinct()
    phone_at = (
        readings.where(matched & readings["timestamp"].isNotNull())
        .groupBy(readings["timestamp"].alias("_pi"))
        .agg(F.sum("_n").alias("_p"))
    )
    flagged = trusted.join(users, trusted["email"] == users["_u"], "left")
    curated = trusted.join(users, trusted["email"] == users["_u"], "left_semi").distinct()
    multiplicity = (
        curated.where(curated["serialnumber"].isNotNull())
        .groupBy(curated["serialnumber"].alias("_s"))
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    device = step_trainer.join(multiplicity, step_trainer["serialnumber"] == multiplicity["_s"], "left")
    gated = device["_m"].isNotNull()
    device_at = (
        device.where(gated)
        .groupBy(device["sensorreadingtime"].alias("_di"))
        .agg(F.sum("_m").alias("_d"))
    )
    aligned = device_at.join(phone_at, device_at["_di"] == phone_at["_pi"], "left")

    def metrics(df: DataFrame, rule: str, **values) -> DataFrame:
        """One aggregate row of ``df``, stacked into (rule, metric, value) rows."""
        row = df.agg(*[v.cast("bigint").alias(k) for k, v in values.items()])
        pairs = ", ".join(f"'{rule}', '{k}', `{k}`" for k in values)
        return row.selectExpr(f"stack({len(values)}, {pairs}) AS (rule, metric, value)")

    zero = F.lit(0)
    has_phone = aligned["_p"].isNotNull()
    parts = [
        metrics(customer, "consent_present", rows_in=F.count(F.lit(1)),
                rows_out=F.count_if(customer[z.CONSENT].isNotNull()),
                rows_dropped=F.count_if(customer[z.CONSENT].isNull())),
        metrics(accelerometer, "consent_cutoff", rows_in=F.count(F.lit(1))),
        metrics(readings, "consent_cutoff", rows_out=F.coalesce(F.sum("_n"), zero),
                rows_dropped=F.count_if(~matched)),
        metrics(flagged, "active_customer", rows_in=F.count(F.lit(1)),
                rows_dropped=F.count_if(flagged["_u"].isNull())),
        metrics(curated, "active_customer", rows_out=F.count(F.lit(1))),
        metrics(device, "device_gate", rows_in=F.count(F.lit(1)), rows_out=F.coalesce(F.sum("_m"), zero),
                rows_dropped=F.count_if(~gated)),
        metrics(device, "time_alignment", rows_in=F.coalesce(F.sum("_m"), zero)),
        metrics(aligned, "time_alignment",
                rows_out=F.coalesce(F.sum(F.when(has_phone, exact_product("_d", "_p"))), zero),
                rows_dropped=F.coalesce(F.sum(F.when(~has_phone, F.col("_d"))), zero)),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    names = customer.sparkSession.createDataFrame(RULES, "rule string, input_table string, output_table string")
    pivot = stacked.groupBy("rule").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("rows_in", "rows_out", "rows_dropped")]
    )
    return names.join(pivot, "rule").select(
        "rule", "input_table", "output_table", "rows_in", "rows_out", "rows_dropped"
    )


def withdrawn_consent(customers: DataFrame, accelerometer_trusted: DataFrame) -> DataFrame:
    """Emails whose latest record carries no research consent although an older
    record does, with the trusted readings the zone jobs still keep for them.

    Consent has no end date, so job 1 keeps the older consenting record and
    job 2 keeps readings under it even after the account dropped consent.
    The latest records are found with a per-email max (NULL ranks lowest), not
    a window, so a large account never lands in one task.
    """
    c = customers.where(customers["email"].isNotNull())
    latest = c.groupBy(c["email"].alias("_e")).agg(F.max("lastupdatedate").alias("_m"))
    tagged = c.join(latest, (c["email"] == latest["_e"]) & c["lastupdatedate"].eqNullSafe(latest["_m"]), "left")
    is_latest = tagged["_e"].isNotNull()
    per_email = tagged.groupBy(tagged["email"].alias("email")).agg(
        F.count_if(~is_latest & tagged[z.CONSENT].isNotNull()).alias("consenting_records"),
        F.count_if(is_latest & tagged[z.CONSENT].isNotNull()).alias("_latest_consenting"),
    )
    withdrawn = per_email.where((F.col("consenting_records") > 0) & (F.col("_latest_consenting") == 0))
    readings = (
        accelerometer_trusted.where(accelerometer_trusted["user"].isNotNull())
        .groupBy(accelerometer_trusted["user"].alias("_u"))
        .agg(F.count(F.lit(1)).alias("trusted_readings"))
    )
    out = withdrawn.join(readings, withdrawn["email"] == readings["_u"], "left")
    return out.select(
        "email", "consenting_records",
        F.coalesce("trusted_readings", F.lit(0)).cast("bigint").alias("trusted_readings"),
    )


def alignment_coverage(device: DataFrame, curated: DataFrame, phone: DataFrame) -> DataFrame:
    """Per trusted device serial: readings, readings with any trusted phone
    reading at the same instant, and readings with one taken by an owner of the
    device (an email on a curated record carrying the serial).

    Instants and (user, instant) pairs are de-duplicated before the joins, so
    each reading meets at most one row on each side.
    """
    instants = phone.select(phone["timestamp"].alias("_i")).where(F.col("_i").isNotNull()).distinct()
    owners = (
        curated.where(curated["serialnumber"].isNotNull() & curated["email"].isNotNull())
        .select(curated["serialnumber"].alias("_o_serial"), curated["email"].alias("_o_email"))
        .distinct()
    )
    user_instants = (
        phone.where(phone["user"].isNotNull() & phone["timestamp"].isNotNull())
        .select(phone["user"].alias("_u"), phone["timestamp"].alias("_t"))
        .distinct()
    )
    # Device (serial, instant) pairs with an owner's phone reading at that instant.
    owned = (
        owners.join(user_instants, owners["_o_email"] == user_instants["_u"])
        .select(F.col("_o_serial").alias("_os"), F.col("_t").alias("_ot"))
        .distinct()
    )
    d = device.where(device["serialnumber"].isNotNull())
    flagged = d.join(instants, d["sensorreadingtime"] == instants["_i"], "left").join(
        owned, (d["serialnumber"] == owned["_os"]) & (d["sensorreadingtime"] == owned["_ot"]), "left"
    )
    return flagged.groupBy(d["serialnumber"]).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.col("_i")).alias("any_aligned"),
        F.count(F.col("_ot")).alias("owner_aligned"),
    )


def readings_before_registration(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per phone user: readings taken before the user's account existed (before
    the earliest registration instant of its customer records), typically
    device clocks reset towards 1970."""
    first = (
        customers.where(customers["email"].isNotNull() & customers["registrationdate"].isNotNull())
        .groupBy(customers["email"].alias("_e"))
        .agg(F.min("registrationdate").alias("registered_at"))
    )
    r = readings.where(readings["timestamp"].isNotNull())
    early = r.join(first, (r["user"] == first["_e"]) & (r["timestamp"] < first["registered_at"]), "inner")
    return early.groupBy(r["user"].alias("user")).agg(
        F.first("registered_at").alias("registered_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min(r["timestamp"]).alias("earliest_reading"),
    )


def consent_cutoff_reasons(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Phone readings per outcome of job 2's rule, the first that applies:
    ``null_user``, ``unknown_user`` (no customer record has that email),
    ``no_consent`` (no record of it consents), ``null_timestamp``,
    ``before_consent`` (every consent is later than the reading), ``kept``.

    Customers collapse to one row per email (earliest consent) before the
    join, so each reading meets at most one row.
    """
    per_email = (
        customers.where(customers["email"].isNotNull())
        .groupBy(customers["email"].alias("_e"))
        .agg(F.min(z.CONSENT).alias("_first_consent"))
    )
    r = readings.join(per_email, readings["user"] == per_email["_e"], "left")
    reason = (
        F.when(r["user"].isNull(), "null_user")
        .when(r["_e"].isNull(), "unknown_user")
        .when(r["_first_consent"].isNull(), "no_consent")
        .when(r["timestamp"].isNull(), "null_timestamp")
        .when(r["timestamp"] < r["_first_consent"], "before_consent")
        .otherwise("kept")
    )
    return r.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("readings"))


def device_gate_reasons(readings: DataFrame, customers: DataFrame, curated: DataFrame) -> DataFrame:
    """Device readings per outcome of job 4's rule, the first that applies:
    ``null_serial``, ``unknown_serial`` (on no customer record),
    ``not_curated`` (on customer records, none curated), ``kept``."""
    known = customers.select(customers["serialnumber"].alias("_k")).where(F.col("_k").isNotNull()).distinct()
    gated = curated.select(curated["serialnumber"].alias("_g")).where(F.col("_g").isNotNull()).distinct()
    r = readings.join(known, readings["serialnumber"] == known["_k"], "left").join(
        gated, readings["serialnumber"] == gated["_g"], "left"
    )
    reason = (
        F.when(r["serialnumber"].isNull(), "null_serial")
        .when(r["_k"].isNull(), "unknown_serial")
        .when(r["_g"].isNull(), "not_curated")
        .otherwise("kept")
    )
    return r.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("readings"))
