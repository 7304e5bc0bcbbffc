"""Column functions checked against plain Python on made-up values."""

from __future__ import annotations

import datetime as dt

from consentlake import schemas
from consentlake.functions.dates import is_calendar_date, utc_day
from consentlake.functions.keys import is_blank, normal_key
from consentlake.sources.landing import conform


def _python_date(text):
    if text is None:
        return None
    if len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit():
        return False
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:])
    if y == 0:
        leap = True
        return 1 <= m <= 12 and 1 <= d <= [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


def test_calendar_dates(spark):
    # Made-up date text, valid and invalid.
    samples = ["1975-02-30", "2000-02-29", "1900-02-29", "1600-02-29", "0000-02-29", "1323-01-01", "2024-13-01",
               "2024-00-10", "2024-01-00", "2024-1-01", " 1980-01-01", "", "abcd-ef-gh", "1980-04-31",
               "1980-04-30", "9999-12-31", None]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_calendar_date(df["t"]).alias("ok")).collect()}
    assert got == {s: _python_date(s) for s in samples}


def test_keys_and_blanks(spark):
    # Made-up emails and blank values.
    samples = [" A@X.com\t", "a@x.com", "\r\n", "", "  ", "x", None]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = {r["t"]: (r["n"], r["b"]) for r in df.select("t", normal_key(df["t"]).alias("n"), is_blank(df["t"]).alias("b")).collect()}
    want = {s: ((s.strip(" \t\r\n").lower(), s.strip(" \t\r\n") == "") if s is not None else (None, None)) for s in samples}
    assert got == want


def test_utc_day(spark):
    # Made-up instants around day boundaries, before 1970 and NULL.
    samples = [0, 86_399_999, 86_400_000, -1, 1709251200000, None]
    df = spark.createDataFrame([(m,) for m in samples], "m bigint")
    got = {r["m"]: r["d"] for r in df.select("m", utc_day(df["m"]).alias("d")).collect()}
    want = {m: (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m)).date().isoformat() if m is not None else None
            for m in samples}
    assert got == want


def test_conform_reads_unfit_values_as_null(spark):
    # Made-up device rows with text where numbers belong, in other key case.
    df = spark.createDataFrame([("5", "S", "7"), ("x", "T", "99999999999")],
                               "SensorReadingTime string, serialNumber string, distanceFromObject string")
    got = [tuple(r) for r in conform(df, schemas.STEP_TRAINER).collect()]
    assert got == [(5, "S", 7), (None, "T", None)]
