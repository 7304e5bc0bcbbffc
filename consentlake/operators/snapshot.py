"""Latest customer record per email, as an upsertable snapshot.

The latest record of an email has the greatest ``lastupdatedate`` (NULL ranks
below every value); identical copies count once and records that tie are all
kept.  The rule is a max per email plus a semi join, so it is associative:
merging batches in any split or order gives the same snapshot, and merging a
batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.schemas import CUSTOMER_COLUMNS

BUCKET = "email_bucket"


def latest_per_email(records: DataFrame) -> DataFrame:
    """Each email's latest distinct records; NULL emails are left out.

    Aggregation (partial, map-side) finds each email's greatest instant, so an
    email with very many records never gathers its rows into one task.
    """
    rows = records.where(records["email"].isNotNull()).select(*CUSTOMER_COLUMNS).distinct()
    best = rows.groupBy(F.col("email").alias("_e")).agg(F.max("lastupdatedate").alias("_m"))
    cond = (rows["email"] == best["_e"]) & rows["lastupdatedate"].eqNullSafe(best["_m"])
    return rows.join(best, cond, "left_semi")


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the snapshot's storage bucket, a hash of the email."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("email"), F.lit(buckets)).cast("int"))
