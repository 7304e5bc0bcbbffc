"""Erasure of customer accounts on request.

A request names an email as the person typed it, so keys are compared after
trimming white space and lower-casing, on both sides.  Rows with a NULL key
are never erased.  Applying the same requests twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.functions.keys import normal_key


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct normalised emails of the requests (repeats act once)."""
    return requests.select(normal_key(requests["email"]).alias("_erase_key")).where(
        F.col("_erase_key").isNotNull()
    ).distinct()


def erase(table: DataFrame, requests: DataFrame, key: str = "email") -> DataFrame:
    """Rows of ``table`` whose key matches no request."""
    keys = request_keys(requests)
    return table.join(keys, normal_key(table[key]) == keys["_erase_key"], "left_anti")


def erasure_summary(table: DataFrame, requests: DataFrame, name: str, key: str = "email") -> DataFrame:
    """One row: the table's rows, the rows a request matches, and the distinct
    normalised keys among them."""
    keys = request_keys(requests)
    marked = table.select(normal_key(table[key]).alias("_k")).join(
        keys.withColumn("_hit", F.lit(True)), F.col("_k") == keys["_erase_key"], "left"
    )
    return marked.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("_hit").isNotNull()).alias("rows_erased"),
        F.countDistinct(F.when(F.col("_hit").isNotNull(), F.col("_k"))).alias("accounts_erased"),
    )


def audit_trail(requests: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per erasure request: its normalised key, whether it is the first request
    for that key (earliest ``requested_at``, then lowest ``request_id``; later
    repeats act as no-ops), and per table the rows its key matches there.

    Each table is counted per normalised key before the join, so a large
    account is one row per table.
    """
    keyed = requests.select(
        "request_id", "email", "requested_at", normal_key(requests["email"]).alias("erase_key")
    )
    first = keyed.groupBy(F.col("erase_key").alias("_fk")).agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first")
    )
    out = keyed.join(first, keyed["erase_key"].eqNullSafe(first["_fk"]), "left").withColumn(
        "first_request", F.col("_first.request_id") == F.col("request_id")
    ).drop("_fk", "_first")
    for name, (table, key) in tables.items():
        counts = (
            table.select(normal_key(table[key]).alias("_k"))
            .where(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        )
        out = out.join(counts, out["erase_key"] == counts["_k"], "left").drop("_k").withColumn(
            f"{name}_rows", F.coalesce(F.col(f"{name}_rows"), F.lit(0)).cast("bigint")
        )
    return out


def residue(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Rows that requested accounts still have: table_name, account, rows, first_requested_at.

    Searches every column named ``email`` or ``user``, in any case.
    """
    counts = None
    for name, table in tables.items():
        for column in [c for c in table.columns if c.lower() in ("email", "user")]:
            found = table.groupBy(F.lit(name).alias("table_name"), normal_key(table[column]).alias("account")).agg(F.count("*").alias("rows"))
            counts = found if counts is None else counts.union(found)
    first = requests.groupBy(normal_key(requests["email"]).alias("account")).agg(F.min("requested_at").alias("first_requested_at"))
    if counts is None:
        return first.select(F.lit("").alias("table_name"), "account", F.lit(0).cast("bigint").alias("rows"), "first_requested_at").limit(0)
    return counts.join(first, "account").groupBy("table_name", "account").agg(F.sum("rows").alias("rows"), F.first("first_requested_at").alias("first_requested_at"))
