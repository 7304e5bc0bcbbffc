"""Refreshed zone tables equal those built from all landing rows at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from consentlake.plans import refresh
from consentlake.plans.refresh import refresh_from_landing, refresh_zones
from consentlake.plans.stores import erase_everywhere, landing_to_training_run
from consentlake.plans.zones import JOB_ORDER, build_zones, run_jobs
from consentlake.sinks.lake import PART, Lake
from consentlake.sources.landing import LandingFeeds, read_landing, read_table
from tests.conftest import data_dir, rows

FEEDS = ("customer", "accelerometer", "step_trainer")


def _dealt(feeds: LandingFeeds, parts: int):
    """Deal rows by their content, so customers may arrive long after their readings."""
    number = {feed: F.pmod(F.xxhash64(*getattr(feeds, feed).columns), F.lit(parts)) for feed in FEEDS}
    return lambda test: LandingFeeds(**{feed: getattr(feeds, feed).where(test(number[feed])) for feed in FEEDS})


def _assert_zones(lake: Lake, feeds: LandingFeeds) -> None:
    expected = build_zones(feeds)
    for name in JOB_ORDER:
        assert rows(lake.table(name)) == rows(getattr(expected, name)), name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("jobs_first", [False, True])
def test_any_division_ends_in_the_same_tables(spark, scratch_dir, scale, jobs_first):
    feeds = read_landing(spark, data_dir(scale))
    part = _dealt(feeds, 3)
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), f"refresh_{scale.replace('.', '_')}_{jobs_first}".lower())
    if jobs_first:
        run_jobs(lake, part(lambda n: n == 0))
    for refresh_id in (1, 1, 2) if jobs_first else (0, 1, 1, 2):  # one is repeated, as after a stop
        refresh_zones(lake, part(lambda n, at=refresh_id: n < at), part(lambda n, at=refresh_id: n == at), refresh_id)
    _assert_zones(lake, feeds)

    refresh_zones(lake, feeds, part(lambda n: n > 2), 3)
    assert all(lake.parts(name).where(F.col(PART) == 3).isEmpty() for name in JOB_ORDER)


def test_new_landing_files_are_taken_once(spark, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    part = _dealt(read_landing(spark, data_dir("odd")), 3)

    def land(number: int) -> None:
        for feed in FEEDS:
            getattr(part(lambda n: n == number), feed).coalesce(1).write.mode("append").parquet(f"{landing}/{feed}_landing.parquet")

    land(0)
    landing_to_training_run(spark, landing)
    lake = Lake.for_source(spark, landing)
    files = lambda: {name: sorted(lake.table(name).inputFiles()) for name in JOB_ORDER}
    before = files()
    refresh_from_landing(spark, landing)
    assert files() == before

    land(1)
    with monkeypatch.context() as patch:  # stopped half-way
        patch.setattr(refresh, "refuse_identifiers", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_from_landing(spark, landing)
    land(2)
    refresh_from_landing(spark, landing)
    assert rows(lake.table("customer_trusted")) == rows(build_zones(part(lambda n: n < 2)).customer_trusted)
    refresh_from_landing(spark, landing)
    _assert_zones(lake, read_landing(spark, landing))
    assert all(set(paths) <= set(files()[name]) for name, paths in before.items())


def test_a_refresh_after_an_erasure(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    part = _dealt(read_landing(spark, data_dir("odd")), 2)
    for number in range(2):
        for feed in FEEDS:
            getattr(part(lambda n: n == number), feed).coalesce(1).write.mode("append").parquet(f"{landing}/{feed}_landing.parquet")
        if not number:
            landing_to_training_run(spark, landing)
            lake = Lake.for_source(spark, landing)
            erase_everywhere(lake, read_table(spark, data_dir("odd"), "erasure_requests"), "first")
            left = rows(lake.table("customer_trusted"))
    refresh_from_landing(spark, landing)
    assert rows(lake.table("customer_trusted")) == left + rows(build_zones(part(lambda n: n == 1)).customer_trusted)

    run_jobs(lake, part(lambda n: n == 0))
    with pytest.raises(ValueError, match="stored anew"):
        refresh_from_landing(spark, landing)
