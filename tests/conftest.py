"""Shared fixtures: one local session, a fresh lake root, DuckDB reference runs.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from consentlake.session import build_session

INPUT_TABLES = [
    "customer_landing",
    "accelerometer_landing",
    "step_trainer_landing",
    "landing_lines",
    "erasure_requests",
    "step_labels",
]


def data_dir(scale: str) -> str:
    """A folder of input tables; ``odd`` is the small copy with nulls and repeats."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="consentlake-tests-")
    session = build_session(
        "consentlake-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "consentlake.lake.root": os.path.join(scratch, "lake"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="consentlake-case-")


def duck(folder: str, sql: str) -> list[tuple]:
    """Run reference SQL in DuckDB over the input tables of ``folder``."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, float_digits=None):
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if float_digits:
            return float(f"{value:.{float_digits}g}")
    return value


def rows(df, float_digits=None) -> Counter:
    """Rows of a Spark DataFrame as a multiset of tuples."""
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in df.collect())


def same_rows(df, expected: list[tuple], float_digits=None) -> None:
    """Equal multisets of rows; computed doubles compared to ``float_digits``."""
    got = rows(df, float_digits)
    want = Counter(tuple(_norm(v, float_digits) for v in r) for r in expected)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
        )
