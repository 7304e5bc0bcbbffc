"""Lines that are nearly JSON, and white space that isn't JSON's. All lines are made up."""

from __future__ import annotations

import pytest

from consentlake.sources import raw_lines

OUTCOMES = {
    "{'user':'a'}": "rejected",
    '{"x":NaN}': "rejected",
    '{"x":1} ': "accepted",
    '{"x":{"a":1,"a":2}}': "accepted",
    "\u0085": "rejected",
    " ": "rejected",
    " \t\r\n": "blank",
}


@pytest.fixture()
def lines(spark):
    def make(values):
        data = [(n, "landing/accelerometer/a.json", n, value) for n, value in enumerate(values)]
        return spark.createDataFrame(data, "line_id long, path string, line_no int, value string")

    return make


def test_outcomes(lines):
    found = {row.value: row.outcome for row in raw_lines.classify(lines(OUTCOMES)).collect()}
    assert found == OUTCOMES


def test_integer_text_ends_where_it_seems_to(lines):
    typed = raw_lines.ingest_feed(lines(['{"timestamp":"123"}', '{"timestamp":"123\\n"}']), "accelerometer")
    assert {row.line_id: row.timestamp for row in typed.collect()} == {0: 123, 1: None}


def test_each_line_is_parsed_once(lines):
    plan = raw_lines.ingest_feed(lines(OUTCOMES), "accelerometer")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_numbers_in_text_columns_keep_their_spelling(lines):
    numbers = ["1.50", "1e5", "-0", "0", "12", "1.00", "-2.5E+03", "123456789012345678901234567890123456789012", "true"]
    values = [f'{{"x": 7.10, "a": "say \\"1.0\\" \\\\", "USER": 3.0, "b": {{"user": 9.90}}, "User" : {number} }}' for number in numbers]
    values += ['{"user":"1.50"}', '{"user":"' + "1é\\\\" * 20_000 + '"}', '{"n":"' + "\\u00e9-1 " * 20_000 + '","user":4.20,"timestamp":5}']
    found = {row.line_id: row for row in raw_lines.ingest_feed(lines(values), "accelerometer").collect()}
    assert [found[n].user for n in range(len(values))] == [*numbers, "1.50", "1é\\" * 20_000, "4.20"]
    assert (found[0].x, found[len(values) - 1].timestamp) == (7.1, 5)
