"""Jobs about single accounts: consent changes and device links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import accounts
from consentlake.plans.zones import ZONE_CTES, build_zones
from consentlake.sources.landing import read_landing


def consent_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Every change of research consent, with the phone readings whose status it alters."""
    feeds = read_landing(spark, landing)
    return accounts.consent_changes(feeds.customer, feeds.accelerometer)


def repair_device_links(spark: SparkSession, landing: str) -> DataFrame:
    """The device that each account uses by its readings, and whether its records agree."""
    feeds = read_landing(spark, landing)
    zones = build_zones(feeds)
    return accounts.device_links(zones.accelerometer_trusted, zones.customers_curated, feeds.step_trainer)


# --- reference SQL (DuckDB) ---------------------------------------------------

CONSENT_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT email, lastupdatedate AS updated, sharewithresearchasofdate AS c FROM customer_landing WHERE email IS NOT NULL),
o AS (SELECT email, updated, c, lag(c) OVER w AS earlier, row_number() OVER w AS nth FROM r
      WINDOW w AS (PARTITION BY email ORDER BY updated NULLS FIRST, c NULLS LAST))
SELECT email, updated AS changed_at, earlier AS consent_before, c AS consent_after,
       (SELECT count(*) FROM accelerometer_landing a WHERE a."user" = o.email AND a."timestamp" IS NOT NULL
        AND coalesce(a."timestamp" >= o.earlier, false) <> coalesce(a."timestamp" >= o.c, false)) AS readings_affected
FROM o WHERE nth > 1 AND earlier IS DISTINCT FROM c
"""
REPAIR_DEVICE_LINKS_SQL = f"""
WITH {ZONE_CTES},
p AS (SELECT a."user" AS u, s.serialnumber AS s, count(DISTINCT a."timestamp") AS n
      FROM accelerometer_trusted a JOIN step_trainer_landing s ON a."timestamp" = s.sensorreadingtime
      WHERE s.serialnumber IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, max(n) OVER (PARTITION BY u) AS bu, max(n) OVER (PARTITION BY s) AS bs FROM p)
SELECT u AS email, s AS serialnumber, n AS shared_instants,
       EXISTS (SELECT 1 FROM customers_curated c WHERE c.email = u AND c.serialnumber = s) AS recorded,
       (SELECT count(*) FROM step_trainer_landing d WHERE d.serialnumber = s) AS device_readings
FROM b WHERE n = bu AND n = bs
"""
