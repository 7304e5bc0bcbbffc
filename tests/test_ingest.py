"""Raw-line ingest against a plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from consentlake import schemas
from consentlake.functions import json_lines as j
from consentlake.plans import ingest as plans
from consentlake.sources import raw_lines
from tests.conftest import data_dir, rows

WS = " \t\r\n"


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text):
    """The ordered (key, value) pairs of a line holding one JSON object, else None."""
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p, parse_constant=_reject_constant)
    except ValueError:
        return None
    return pairs if isinstance(pairs, list) and (text.strip(WS).startswith("{")) else None


def _int_text(s):
    body = s[1:] if s[:1] in "+-" else s
    return body.isdigit() and body.isascii()


def _decimal_text(s):
    body = s[1:] if s[:1] in "+-" else s
    if body.count(".") > 1 or not body.replace(".", "").isdigit() or not body.replace(".", "").isascii():
        return False
    return body not in ("", ".")


def typed_value(value, kind):
    if value is None:
        return None
    if kind == "string":
        if isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        return json.dumps(value, separators=(",", ":")) if isinstance(value, (list, dict)) else str(value)
    lo, hi = (-(2**63), 2**63 - 1) if kind == "bigint" else (-(2**31), 2**31 - 1)
    if kind in ("bigint", "int"):
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return value if lo <= value <= hi else None
        if isinstance(value, str) and _int_text(value):
            n = int(value)
            return n if lo <= n <= hi else None
        return None
    if kind == "double":
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return float(value)
        if isinstance(value, str) and _decimal_text(value):
            return float(value)
        return None
    raise ValueError(kind)


def brute_force(folder, feed):
    table = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    schema = schemas.FEEDS[feed]
    out = []
    for line in table:
        if not line["path"].startswith(f"landing/{feed}/") or line["value"].strip(WS) == "":
            continue
        pairs = parse_object(line["value"])
        if pairs is None:
            continue
        last = {}
        for key, value in pairs:
            last[key.lower()] = value
        row = [line["line_id"]]
        for f in schema.fields:
            kind = {"string": "string", "bigint": "bigint", "int": "int", "double": "double"}[f.dataType.simpleString()]
            row.append(typed_value(last.get(f.name), kind))
        out.append(tuple(row))
    return Counter(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["customer", "accelerometer", "step_trainer"])
def test_ingest_matches_plain_python(spark, scale, feed):
    folder = data_dir(scale)
    got = rows(getattr(plans, f"ingest_{feed}_lines")(spark, folder))
    want = brute_force(folder, feed)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_every_non_blank_line_is_ingested_or_quarantined(spark):
    folder = data_dir("sf0.01")
    lines = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    non_blank = {r["line_id"] for r in lines if r["value"].strip(WS)}
    accepted = set()
    for feed in schemas.FEEDS:
        accepted |= {r[0] for r in rows(getattr(plans, f"ingest_{feed}_lines")(spark, folder))}
    rejected = {r[0] for r in rows(plans.quarantine_malformed_lines(spark, folder))}
    assert not accepted & rejected and accepted | rejected == non_blank


def test_edge_lines(spark):
    # Lines made up for the test: key spellings, typed values and malformed input.
    lines = [
        '{"user":"a","timestamp":5,"x":1}', '{"user":"b","TimeStamp":6,"timestamp":"7"}',
        '{"user":"c","timestamp":""}', '{"user":"d","timestamp":null,"x":"1.5"}',
        '{"user":"e","timestamp":1.5,"x":"abc"}', '{"user":"f","timestamp":"+8","x":true}',
        '{broken', '[1]', '', '   ', 'null', '﻿{"user":"g"}', '{"user":"h"} {"user":"i"}',
        '{"user":"j"} x', ' \t{"user":"k"}\r', '{"user":"l\\u00e9","timestamp":99999999999999999999}',
        '{"user":"m"},{"\\u0000":0}]', '{"user":"n"}]',
    ]
    df = spark.createDataFrame(
        [(i, f"landing/accelerometer/2024/03/01/f{i}.json", 1, v) for i, v in enumerate(lines)],
        "line_id bigint, path string, line_no int, value string",
    )
    got = {r[0]: r[1:] for r in raw_lines.ingest_feed(df, "accelerometer").collect()}
    assert got == {
        0: ("a", 5, 1.0, None, None), 1: ("b", 7, None, None, None), 2: ("c", None, None, None, None),
        3: ("d", None, 1.5, None, None), 4: ("e", None, None, None, None), 5: ("f", 8, None, None, None),
        14: ("k", None, None, None, None), 15: ("lé", None, None, None, None),
    }
    rejected = {r[0] for r in raw_lines.quarantine(df).collect()}
    assert rejected == {6, 7, 10, 11, 12, 13, 16, 17}


def _lines(folder):
    """Each raw line in plain Python: the line, its feed, its state and its JSON pairs."""
    for line in pq.read_table(f"{folder}/landing_lines.parquet").to_pylist():
        pairs = parse_object(line["value"])
        state = "blank" if not line["value"].strip(WS) else "rejected" if pairs is None else "accepted"
        yield line, line["path"].split("/")[1], state, pairs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_and_inventory_match_plain_python(spark, scale):
    folder = data_dir(scale)
    files = defaultdict(Counter)
    for line, _, state, _ in _lines(folder):
        files[line["path"]][state] += 1
    assert files
    inventory = plans.landing_file_inventory(spark, folder).drop("first_arrival")
    assert rows(inventory) == Counter(
        (path, path.split("/")[1], n.total(), n["blank"], n["rejected"], n["accepted"], "/replay/" in path) for path, n in files.items()
    )
    feeds = defaultdict(lambda: [0, 0, 0, 0])
    for path, n in files.items():
        filled, nested = n["rejected"] + n["accepted"], "/replay/" in path
        feeds[path.split("/")[1]] = [x + y for x, y in zip(feeds[path.split("/")[1]], (1, nested, filled, nested * filled), strict=True)]
    assert rows(plans.scan_json_recursive(spark, folder)) == Counter((feed, *counts) for feed, counts in feeds.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_profile_matches_plain_python(spark, scale):
    folder = data_dir(scale)
    keys = defaultdict(lambda: [0, 0, 0, 0])
    for _, feed, state, pairs in _lines(folder):
        for key, value in dict(pairs).items() if state == "accepted" else ():
            number = isinstance(value, (int, float)) and not isinstance(value, bool)
            keys[feed, key] = [x + y for x, y in zip(keys[feed, key], (1, value is None, isinstance(value, str), number), strict=True)]
    assert keys
    assert rows(plans.profile_json_keys(spark, folder)) == Counter((*key, *counts) for key, counts in keys.items())


def test_late_arrivals_and_lag_profile(spark):
    folder = data_dir("sf0.01")
    arrived = {line["line_id"]: line["arrived_at"] for line, *_ in _lines(folder)}
    late = Counter()
    for feed, at in (("accelerometer", 2), ("step_trainer", 1)):
        for row in brute_force(folder, feed).elements():
            moment = arrived[row[0]].replace(tzinfo=dt.timezone.utc)
            lag = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1) - (row[at] or 0)
            if row[at] is not None and lag > 86_400_000:
                late[row[0], feed, row[at], lag] += 1
    assert late
    assert rows(plans.late_arrivals(spark, folder).drop("arrived_at")) == late
    lags = sorted(r["lag_ms"] for r in raw_lines.reading_lags(plans._lines(spark, folder)).where(
        "feed = 'accelerometer'").collect())
    prof = {r["feed"]: r for r in plans.arrival_lag_profile(spark, folder).collect()}["accelerometer"]
    n = len(lags)
    assert prof["lines"] == n and prof["max_lag_ms"] == lags[-1]
    for q, v in ((0.5, prof["p50_lag_ms"]), (0.99, prof["p99_lag_ms"])):
        ranks = [i + 1 for i, x in enumerate(lags) if x == v]
        assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_register_landing_tables_is_repeatable(spark):
    folder = data_dir("sf0.001")
    first = rows(plans.register_landing_tables(spark, folder))
    assert rows(plans.register_landing_tables(spark, folder)) == first
    counts = dict(first.keys())
    for feed in schemas.FEEDS:
        assert counts[f"{feed}_landing"] == rows(getattr(plans, f"ingest_{feed}_lines")(spark, folder)).total()


def test_typing_rules_on_a_small_schema(spark):
    # Made-up lines: key spellings, typed values, malformed and blank input.
    schema = StructType([StructField("id", StringType()), StructField("optin", LongType())])
    lines = ['{"id":"a","optIn":5}', '{"id":"b","optin":6}', '{"id":"c","OPTIN":""}',
             '{"id":"d","optIn":1,"optin":2}', '{"id":"e","optIn":null}', '{"id":"f","optIn":"7"}',
             '{"id":"g","optIn":1.5}', '{broken', '[1]', '']
    df = spark.createDataFrame([(v,) for v in lines], "value string").withColumn("_w", F.expr(j.WRAPPED))
    out = df.withColumn("outcome", F.expr(j.OUTCOME))
    got = {tuple(r) for r in out.where("outcome = 'accepted'").selectExpr(*j.typed_columns(schema)).collect()}
    assert got == {("a", 5), ("b", 6), ("c", None), ("d", 2), ("e", None), ("f", 7), ("g", None)}
    assert sorted(r["outcome"] for r in out.where("outcome <> 'accepted'").collect()) == ["blank", "rejected",
                                                                                          "rejected"]


def test_nested_values_with_repeated_keys_are_accepted(spark):
    # Made-up lines: nested values, one repeating a key inside the nested object.
    lines = ['{"user":"a","n":{"b":1,"b":2}}', '{"user":"b","n":[1,{"c":2}]}', '{"user":"c","user":"d"}']
    df = spark.createDataFrame(
        [(i, "landing/accelerometer/2024/03/01/f.json", i, v) for i, v in enumerate(lines)],
        "line_id bigint, path string, line_no int, value string",
    )
    got = {r["line_id"]: r["user"] for r in raw_lines.ingest_feed(df, "accelerometer").collect()}
    assert got == {0: "a", 1: "b", 2: "d"}
