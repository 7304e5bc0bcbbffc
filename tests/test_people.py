"""Accounts of one person. All names, phones and serials are made up for these tests."""

from __future__ import annotations

import random

from consentlake.operators.people import requested_people
from consentlake.plans.stores import erase_people
from consentlake.sinks.lake import Lake

COLUMNS = "email string, customername string, phone string, serialnumber string"


def _persons(records):
    """Plain Python: normal records by account, and each account's least linked account."""
    normal = lambda text: None if text is None else text.strip(" \t\r\n").lower()
    rows = [(normal(e), normal(n), "".join(c for c in p or "" if c in "0123456789"), s) for e, n, p, s in records if e is not None]
    person = {row[0]: row[0] for row in rows}
    changed = True
    while changed:
        changed = False
        for a, name_a, phone_a, serial_a in rows:
            for b, name_b, phone_b, serial_b in rows:
                if name_a and name_a == name_b and ((phone_a and phone_a == phone_b) or (serial_a and serial_a == serial_b)) and person[a] > person[b]:
                    person[a], changed = person[b], True
    return rows, person


def test_equals_plain_python(spark):
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    records = [
        (pick(None, f"u{n % 90}@x.test", f" U{n % 90}@X.test "), pick(None, "", f"Name {rng.randrange(12)}", f"name {rng.randrange(12)} "),
         pick(None, "", f"+1 {rng.randrange(12)}", f"1{rng.randrange(12)}"), pick(None, "", f"s{rng.randrange(20)}", "shared"))
        for n in range(400)
    ]
    requested = {f"u{n}@x.test" for n in range(3, 90, 8)}
    asked = [("U3@x.test",), ("nobody@x.test",), (None,), *[(f"{account} ",) for account in requested]]
    rows, person = _persons(records)
    wanted = {person[account] for account in requested & set(person)}
    expected = {(a, p, a in requested, sum(row[0] == a for row in rows)) for a, p in person.items() if p in wanted}
    people, ties = requested_people(spark.createDataFrame(records, COLUMNS), spark.createDataFrame(asked, "email string"))
    assert {tuple(row) for row in people.collect()} == expected

    tied = {row.account: row for row in ties.collect()}
    assert set(tied) == {account for account, _, asked_for, _ in expected if not asked_for} and len(tied) > 2
    for row in tied.values():
        assert (row.steps == 1 and row.tied_to in requested) or tied[row.tied_to].steps == row.steps - 1
        assert row.kind in ("phone", "serialnumber")


def test_chains_are_followed_and_strangers_stay(spark, scratch_dir):
    chain = [(f"a{n:02}@x.test", "Ann", None, f"s{n // 2}") for n in range(12)] + [(f"a{n:02}@x.test", "Ann", f"{(n + 1) // 2}", None) for n in range(12)]
    stranger = ("bob@x.test", "Bob", None, "s0")
    customers = spark.createDataFrame([*chain, stranger], COLUMNS)
    lake = Lake(spark, scratch_dir, "people_test")
    lake.replace(customers, "customer_trusted")
    erased = erase_people(lake, customers, spark.createDataFrame([("a11@x.test",)], "email string"))
    assert {(row.account, row.person) for row in erased.collect()} == {(f"a{n:02}@x.test", "a00@x.test") for n in range(12)}
    assert [row.email for row in lake.table("customer_trusted").collect()] == ["bob@x.test"]
    assert lake.table("erased_account_ties").where("account = 'a00@x.test'").first().steps == 11


def test_no_requests(spark):
    people, ties = requested_people(spark.createDataFrame([("a@x.test", "A", "1", "s")], COLUMNS), spark.createDataFrame([], "email string"))
    assert people.count() == ties.count() == 0
