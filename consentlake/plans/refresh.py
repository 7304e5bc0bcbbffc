"""Bring the stored zone tables up to date with what has landed since the last time.

Landing rows are only ever added, and so are the rows that the zone rules make of them. A
refresh therefore computes just the rows that new records or readings add: new readings meet
all customers, and earlier readings meet only new customers. A consent that arrives late so
admits readings that landed long before.

Zone tables are kept in parts. The zone jobs store part 0, and each refresh adds the next one,
which a repeated refresh replaces. ``refresh_from_landing`` keeps note of the landing files that
the tables have seen, so a refresh after any finished run takes just the files that are new.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators import zones as z
from consentlake.operators.checks import refuse_identifiers
from consentlake.plans.zones import JOB_ORDER
from consentlake.sinks.lake import PART, Lake
from consentlake.sinks.ledger import RunLedger
from consentlake.sources.landing import LandingFeeds, read_landing, read_landing_files

#: Name of the refreshes in the run ledger, and the table of landing files that they have seen.
MARKS, SEEN = "refresh", "_landing_files"


def refresh_zones(lake: Lake, earlier: LandingFeeds, arrived: LandingFeeds, refresh_id: int) -> DataFrame:
    """Add to the five zone tables what ``arrived`` brings; return the training table.

    ``earlier`` is all that former refreshes were given. Ids ascend from refresh to refresh;
    one that stopped is called again with the same id and rows before the next begins.
    """

    def add(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store new rows; return them, and all rows up to this refresh."""
        lake.put_part(rows, name, refresh_id)
        table = lake.parts(name)
        return table.where(F.col(PART) == refresh_id).drop(PART), table.where(F.col(PART) <= refresh_id).drop(PART)

    def before(name: str, columns: list[str], like: DataFrame) -> DataFrame:
        stored = lake.parts(name).where(F.col(PART) < refresh_id) if lake.exists(name) else like.limit(0)
        return stored.select(*columns)

    new_customers, customers = add("customer_trusted", z.require_consent(arrived.customer))

    phone = z.consent_gate(arrived.accelerometer, customers)
    # Earlier readings matter only to new consents, and only from the first of these on.
    since = new_customers.agg(F.min(z.CONSENT)).first()[0]
    if since is not None:
        phone = phone.union(z.consent_gate(earlier.accelerometer.where(F.col("timestamp") >= since), new_customers))
    new_phone, phone = add("accelerometer_trusted", phone)

    # An account has curated records from its first trusted reading on.
    curated = before("customers_curated", schemas.CUSTOMER_COLUMNS, customers)
    active = curated.select(F.col("email").alias("user"))
    candidates = z.active_customers(customers, new_phone).union(z.active_customers(new_customers, active))
    new_curated, curated = add("customers_curated", candidates.subtract(curated))

    device = z.device_gate(arrived.step_trainer, curated)
    if not new_curated.isEmpty():
        device = device.union(z.device_gate(earlier.step_trainer, new_curated))
    earlier_device = before("step_trainer_trusted", schemas.STEP_TRAINER_COLUMNS, arrived.step_trainer)
    new_device, _ = add("step_trainer_trusted", device)

    pairs = z.training_table(new_device, phone).union(z.training_table(earlier_device, new_phone))
    return add("machine_learning_curated", refuse_identifiers(pairs, "machine_learning_curated"))[1]


def _version(lake: Lake, name: str) -> str:
    """A file of the table's part 0, which changes when the table is stored anew."""
    return min(lake.parts(name).where(F.col(PART) == 0).inputFiles(), default="")


def _note_files(lake: Lake, run: str, refresh_id: int, files: dict[str, list[str]]) -> None:
    rows = [(feed, path) for feed, paths in files.items() for path in paths]
    lake.spark.createDataFrame(rows, "feed string, path string").write.mode("overwrite").parquet(f"{lake.location(SEEN)}/{run}/{PART}={refresh_id}")


def _noted_files(lake: Lake, run: str, refresh_id: int) -> dict[int, dict[str, list[str]]]:
    """Landing files by the refresh that took them, up to ``refresh_id``."""
    found: dict[int, dict[str, list[str]]] = {}
    notes = lake.spark.read.parquet(f"{lake.location(SEEN)}/{run}")
    for row in notes.where(F.col(PART) <= refresh_id).collect():
        found.setdefault(row[PART], {}).setdefault(row["feed"], []).append(row["path"])
    return found


def landing_files(feeds: LandingFeeds) -> dict[str, list[str]]:
    """The files that each feed was read from."""
    return {feed: getattr(feeds, feed).inputFiles() for feed in schemas.FEEDS}


def note_full_run(lake: Lake, feeds: LandingFeeds) -> None:
    """Note that the stored zone tables hold all of ``feeds``, for refreshes to go on from."""
    run = uuid.uuid4().hex
    _note_files(lake, run, 0, landing_files(feeds))
    versions = {name: _version(lake, name) for name in JOB_ORDER}
    RunLedger(lake).record(MARKS, "zones", "done", json.dumps({"run": run, "refresh_id": 0, "versions": versions}))


def replace_in_place(lake: Lake, rows: DataFrame, name: str) -> DataFrame:
    """Replace a stored table by what is left of its own rows; refreshes still go on from it."""
    in_parts = PART in lake.parts(name).columns
    ledger = RunLedger(lake)
    state, detail = ledger.states(MARKS).get("zones", ("", "{}"))
    mark = json.loads(detail)
    known = in_parts and mark.get("versions", {}).get(name) == _version(lake, name)
    result = lake.replace(rows, name, parts=in_parts)
    if known:
        mark["versions"][name] = _version(lake, name)
        ledger.record(MARKS, "zones", state, json.dumps(mark))
    return result


def refresh_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Bring the stored zone tables up to date with the files that have landed since they were.

    A full run (``landing_to_training_run``) comes first. A call that was stopped is finished
    by the next one, with the files that it had taken. Returns the training table. If another
    job has stored a zone table anew in the meantime, the call is refused, as nobody knows
    which files that table has seen.
    """
    lake = Lake.for_source(spark, landing)
    ledger = RunLedger(lake)
    state, detail = ledger.states(MARKS).get("zones", ("", "{}"))
    mark = json.loads(detail)
    if not mark or any(version != _version(lake, name) for name, version in mark["versions"].items()):
        raise ValueError("the zone tables were not stored by a full run, or were stored anew since; run landing_to_training_run first")

    if state == "done":
        seen = {path for files in _noted_files(lake, mark["run"], mark["refresh_id"]).values() for paths in files.values() for path in paths}
        new = {feed: [path for path in paths if path not in seen] for feed, paths in landing_files(read_landing(spark, landing)).items()}
        if not any(new.values()):
            return lake.table(JOB_ORDER[-1])
        mark["refresh_id"] += 1
        _note_files(lake, mark["run"], mark["refresh_id"], new)
        ledger.record(MARKS, "zones", "begun", json.dumps(mark))
    noted = _noted_files(lake, mark["run"], mark["refresh_id"])
    arrived = noted.pop(mark["refresh_id"])
    earlier = {feed: [path for files in noted.values() for path in files.get(feed, [])] for feed in schemas.FEEDS}
    result = refresh_zones(lake, read_landing_files(spark, earlier), read_landing_files(spark, arrived), mark["refresh_id"])
    ledger.record(MARKS, "zones", "done", json.dumps(mark))
    return result
