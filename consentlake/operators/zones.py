"""The five zone rules and their variants, as DataFrame functions.

All joins are exact: strings are compared as stored (no trimming or case
folding) and a NULL key never matches.  Inner joins keep their multiset
semantics (a reading that qualifies against two customer records appears
twice); the ``*_semi`` forms keep each input row at most once.

No join is forced to broadcast.  Customer tables can be large, so the plan is
left to adaptive execution, which broadcasts a side only after measuring it
and splits skewed partitions (a hot test account, a shared serial, a busy
instant) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.schemas import (
    ACCELEROMETER_COLUMNS,
    CUSTOMER_COLUMNS,
    IDENTIFIER_COLUMNS,
    STEP_TRAINER_COLUMNS,
    TRAINING_COLUMNS,
)

CONSENT = "sharewithresearchasofdate"


def _own(df: DataFrame, columns: list[str]) -> list:
    return [df[f"`{c}`"] for c in columns]


def require_consent(customers: DataFrame) -> DataFrame:
    """Job 1: customer records that carry a research consent instant.

    Zero, negative and future instants are consents; nothing is de-duplicated.
    """
    return customers.where(customers[CONSENT].isNotNull())


def lacking_consent(customers: DataFrame) -> DataFrame:
    """Customer records with no research consent (the complement of job 1)."""
    return customers.where(customers[CONSENT].isNull())


def _consents(trusted: DataFrame) -> DataFrame:
    return trusted.select(
        trusted["email"].alias("_c_email"), trusted[CONSENT].alias("_c_consent")
    ).where(F.col("_c_email").isNotNull())


def consent_gate(readings: DataFrame, trusted: DataFrame, cutoff: bool = True) -> DataFrame:
    """Job 2: phone readings whose owner consented at or before the reading.

    One row per (reading, qualifying trusted record).  With ``cutoff=False``
    the time condition is dropped (the baseline variant), so any reading of an
    account with a trusted record passes, NULL instants included.
    """
    c = _consents(trusted)
    cond = readings["user"] == c["_c_email"]
    if cutoff:
        cond = cond & (readings["timestamp"] >= c["_c_consent"])
    return readings.join(c, cond, "inner").select(*_own(readings, ACCELEROMETER_COLUMNS))


def consent_gate_semi(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Membership form of job 2: each reading at most once, per input copy."""
    c = _consents(trusted)
    cond = (readings["user"] == c["_c_email"]) & (readings["timestamp"] >= c["_c_consent"])
    return readings.join(c, cond, "left_semi")


def pre_consent_readings(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Readings taken before the consent of a trusted record of their owner.

    One row per (reading, trusted record) pair, with that record's consent
    instant as ``consent_at``: exactly the pairs the cut-off discards.
    """
    c = _consents(trusted)
    cond = (readings["user"] == c["_c_email"]) & (readings["timestamp"] < c["_c_consent"])
    return readings.join(c, cond, "inner").select(
        *_own(readings, ACCELEROMETER_COLUMNS), c["_c_consent"].alias("consent_at")
    )


def active_users(accelerometer_trusted: DataFrame) -> DataFrame:
    """Distinct non-NULL users of the trusted readings, as ``_a_user``.

    Pre-aggregated before any join, so a hot account is a single row.
    """
    return (
        accelerometer_trusted.select(accelerometer_trusted["user"].alias("_a_user"))
        .where(F.col("_a_user").isNotNull())
        .distinct()
    )


def active_customers(trusted: DataFrame, accelerometer_trusted: DataFrame) -> DataFrame:
    """Job 3: distinct trusted records with at least one trusted reading.

    Written as a semi join on the distinct reading users, which gives the same
    rows as join-then-DISTINCT without fanning customers out over readings.
    """
    users = active_users(accelerometer_trusted)
    return (
        trusted.join(users, trusted["email"] == users["_a_user"], "left_semi")
        .select(*_own(trusted, CUSTOMER_COLUMNS))
        .distinct()
    )


def inactive_customers(trusted: DataFrame, accelerometer_trusted: DataFrame) -> DataFrame:
    """Distinct trusted records whose email is no trusted reading's user.

    Records with a NULL email are included: they can never be active.
    """
    users = active_users(accelerometer_trusted)
    return (
        trusted.join(users, trusted["email"] == users["_a_user"], "left_anti")
        .select(*_own(trusted, CUSTOMER_COLUMNS))
        .distinct()
    )


def _serials(customers: DataFrame, with_consent: bool = False) -> DataFrame:
    cols = [customers["serialnumber"].alias("_c_serial")]
    if with_consent:
        cols.append(customers[CONSENT].alias("_c_consent"))
    return customers.select(*cols).where(F.col("_c_serial").isNotNull())


def device_gate(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Job 4: device readings whose serial is on a gating customer record.

    One row per (reading, record) pair: a serial on several records multiplies
    the reading.  No time condition, as in the zone job.
    """
    c = _serials(customers)
    return readings.join(c, readings["serialnumber"] == c["_c_serial"], "inner").select(
        *_own(readings, STEP_TRAINER_COLUMNS)
    )


def device_gate_semi(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Membership form of job 4: each device reading at most once per copy."""
    c = _serials(customers)
    return readings.join(c, readings["serialnumber"] == c["_c_serial"], "left_semi")


def device_gate_with_cutoff(readings: DataFrame, customers: DataFrame, before: bool = False) -> DataFrame:
    """Job 4 with the consent cut-off applied to device readings.

    ``before=False`` keeps pairs with the reading at or after the record's
    consent; ``before=True`` returns the complement pairs (reading strictly
    before consent) with that consent as ``consent_at``.
    """
    c = _serials(customers, with_consent=True)
    on_serial = readings["serialnumber"] == c["_c_serial"]
    if before:
        cond = on_serial & (readings["sensorreadingtime"] < c["_c_consent"])
        return readings.join(c, cond, "inner").select(
            *_own(readings, STEP_TRAINER_COLUMNS), c["_c_consent"].alias("consent_at")
        )
    cond = on_serial & (readings["sensorreadingtime"] >= c["_c_consent"])
    return readings.join(c, cond, "inner").select(*_own(readings, STEP_TRAINER_COLUMNS))


def keep_columns(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Project onto an allow-list, so a new upstream column cannot leak through."""
    return df.select(*[df[f"`{c}`"] for c in allowed])


def forbidden_in(df: DataFrame, deny: tuple[str, ...] = IDENTIFIER_COLUMNS) -> list[str]:
    """Column names of ``df`` that, lower-cased, are on the deny-list."""
    return [c for c in df.columns if c.lower() in deny]


def align_on_time(device: DataFrame, phone: DataFrame) -> DataFrame:
    """Job 5: pair every device reading with every phone reading of the same
    millisecond, keeping only the six training columns.

    There is no owner condition, so the output has sum over instants of
    device rows times phone rows.  Busy instants make skewed partitions, which
    adaptive execution splits across tasks.
    """
    p = phone.select(
        phone["timestamp"].alias("_p_time"), phone["x"].alias("_p_x"),
        phone["y"].alias("_p_y"), phone["z"].alias("_p_z"),
    )
    joined = device.join(p, device["sensorreadingtime"] == p["_p_time"], "inner")
    return joined.select(
        *_own(device, STEP_TRAINER_COLUMNS),
        p["_p_x"].alias("x"), p["_p_y"].alias("y"), p["_p_z"].alias("z"),
    )


def align_by_owner(device: DataFrame, curated: DataFrame, phone: DataFrame) -> DataFrame:
    """Training rows restricted to phone readings taken by an owner of the device.

    One row per (device reading, curated record, phone reading) with equal
    serial, email = user and equal instant; repeats multiply as in a join.
    """
    owners = curated.select(
        curated["serialnumber"].alias("_o_serial"), curated["email"].alias("_o_email")
    ).where(F.col("_o_serial").isNotNull() & F.col("_o_email").isNotNull())
    p = phone.select(
        phone["user"].alias("_p_user"), phone["timestamp"].alias("_p_time"),
        phone["x"].alias("_p_x"), phone["y"].alias("_p_y"), phone["z"].alias("_p_z"),
    )
    # Phone readings meet their few accounts first: a device on many records would meet them all.
    owned = p.join(owners, p["_p_user"] == owners["_o_email"], "inner")
    joined = device.join(
        owned, (device["serialnumber"] == owned["_o_serial"]) & (device["sensorreadingtime"] == owned["_p_time"]), "inner"
    )
    return joined.select(
        *_own(device, STEP_TRAINER_COLUMNS),
        owned["_p_x"].alias("x"), owned["_p_y"].alias("y"), owned["_p_z"].alias("z"),
    )


def training_table(device: DataFrame, phone: DataFrame) -> DataFrame:
    """Job 5 with the allow-list applied."""
    return keep_columns(align_on_time(device, phone), TRAINING_COLUMNS)
