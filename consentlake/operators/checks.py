"""Data checks returned as report DataFrames, plus ``enforce`` to fail a run.

Reports are small by construction (one row per table or per rule), so
``enforce`` may bring them to the driver to decide the run's outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.operators import zones as z
from consentlake.schemas import IDENTIFIER_COLUMNS


class CheckFailed(AssertionError):
    """A data check reported FAIL."""


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats and NULL rows included."""
    parts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, t in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_count_contract(counts: DataFrame, expected: dict[str, int]) -> DataFrame:
    """Expected against actual per table named in ``expected``; PASS or FAIL.

    ``counts`` has (table_name, rows).  The expectations are a handful of rows,
    so they join as a literal table.
    """
    spark = counts.sparkSession
    exp = spark.createDataFrame(
        [(name, int(n)) for name, n in expected.items()], "table_name string, expected bigint"
    )
    joined = exp.join(counts, "table_name", "left")
    actual = F.coalesce(joined["rows"], F.lit(0)).cast("bigint")
    return joined.select(
        "table_name", "expected", actual.alias("actual"),
        F.when(actual == joined["expected"], F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def forbidden_columns(spark: SparkSession, tables: dict[str, DataFrame],
                      deny: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """(table, column) for every column whose lower-cased name is on the deny-list.

    Only schemas are inspected, never values.
    """
    found = [(name, c) for name, df in tables.items() for c in z.forbidden_in(df, deny)]
    return spark.createDataFrame(found, "table_name string, column_name string")


def refuse_identifiers(df: DataFrame, name: str, deny: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """``df`` itself, or ``CheckFailed`` if one of its columns is on the deny-list."""
    if found := z.forbidden_in(df, deny):
        raise CheckFailed(f"{name} has identifier columns: {', '.join(found)}")
    return df


def consent_not_null(trusted: DataFrame) -> DataFrame:
    """Rows checked, rows lacking a consent instant, PASS when there are none."""
    return trusted.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(trusted[z.CONSENT].isNull()).alias("violations"),
    ).withColumn("status", F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def enforce(report: DataFrame, status_col: str = "status") -> DataFrame:
    """Evaluate a small report, and raise ``CheckFailed`` if any row is FAIL.

    Every row is reported in the exception; the evaluated report is returned
    otherwise, so it is not recomputed.
    """
    rows = report.collect()
    failed = [r for r in rows if r[status_col] == "FAIL"]
    if failed:
        raise CheckFailed("check failed: " + "; ".join(str(r.asDict()) for r in rows))
    return report.sparkSession.createDataFrame(rows, report.schema)
