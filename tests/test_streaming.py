"""Streaming jobs reach the batch jobs' results, and survive restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.plans import ingest as ingest_plans
from consentlake.plans import zones as zone_plans
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import read_landing
from consentlake.streaming import alignment
from consentlake.streaming import ingest as si
from consentlake.streaming import zones as sz
from tests.conftest import data_dir, rows


@pytest.mark.parametrize("stream,batch", [
    (sz.stream_customer_trusted, zone_plans.customer_trusted),
    (sz.stream_accelerometer_trusted, zone_plans.accelerometer_trusted),
    (sz.stream_step_trainer_trusted, zone_plans.step_trainer_trusted),
    (alignment.stream_training_alignment, zone_plans.machine_learning_curated),
], ids=["customer", "accelerometer", "step_trainer", "alignment"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_equals_batch_and_rerun_adds_nothing(spark, stream, batch, scale):
    folder = data_dir(scale)
    expected = rows(batch(spark, folder))
    assert rows(stream(spark, folder)) == expected
    assert rows(stream(spark, folder)) == expected


def test_a_changed_consent_rebuilds_the_gated_streams(spark, scratch_dir):
    source, folder = data_dir("sf0.001"), os.path.join(scratch_dir, "landing")
    for feed in ("accelerometer", "step_trainer", "customer"):
        spark.read.parquet(f"{source}/{feed}_landing.parquet").coalesce(1).write.parquet(f"{folder}/{feed}_landing.parquet")
    before = rows(alignment.stream_training_alignment(spark, folder))
    # Made up for the test: every account consents from the start.
    consenting = spark.read.parquet(f"{source}/customer_landing.parquet").withColumn("sharewithresearchasofdate", F.lit(0).cast("bigint"))
    consenting.write.mode("append").parquet(f"{folder}/customer_landing.parquet")
    after = rows(alignment.stream_training_alignment(spark, folder))
    assert after == rows(zone_plans.machine_learning_curated(spark, folder)) != before


def _split(path, target, parts):
    table = pq.read_table(path)
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    return [(table.slice(i * step, step), os.path.join(target, f"part-{i}.parquet")) for i in range(parts)]


def test_late_files_are_picked_up_without_duplicates(spark, scratch_dir):
    folder = data_dir("sf0.01")
    feeds = read_landing(spark, folder)
    trusted = zone_plans.build_zones(feeds).customer_trusted
    pieces = _split(os.path.join(folder, "accelerometer_landing.parquet"), os.path.join(scratch_dir, "acc"), 3)
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), "stream_restart_test")
    for i, (piece, path) in enumerate(pieces):
        pq.write_table(piece, path)
        src = sz.read_stream(spark, os.path.join(scratch_dir, "acc"), schemas.ACCELEROMETER, max_files_per_trigger=1)
        sz.run_to_completion(sz.start_append(sz.accelerometer_trusted_stream(src, trusted), lake, "acc_trusted"))
    assert rows(lake.table("acc_trusted")) == rows(zone_plans.build_zones(feeds).accelerometer_trusted)


def test_alignment_pairs_whichever_side_arrives_first(spark, scratch_dir):
    folder = data_dir("sf0.001")
    zones = zone_plans.build_zones(read_landing(spark, folder))
    dev_dir, ph_dir = os.path.join(scratch_dir, "dev"), os.path.join(scratch_dir, "ph")
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), "stream_alignment_test")
    device, phone = zones.step_trainer_trusted, zones.accelerometer_trusted
    # Device rows land first, phone rows in a later run; then the rest of the device rows.
    device.where("sensorreadingtime % 2 = 0").write.parquet(os.path.join(dev_dir, "a"))
    phone.write.parquet(os.path.join(ph_dir, "a"))
    for replay in (False, False, True):
        if replay:
            _forget_last_commit(sz.checkpoint_of(lake, "ml"))
        d = sz.read_stream(spark, dev_dir + "/*", schemas.STEP_TRAINER)
        p = sz.read_stream(spark, ph_dir + "/*", schemas.ACCELEROMETER)
        sz.run_to_completion(alignment.align_stream(d, p, lake, "ml"))
        device.where("NOT sensorreadingtime % 2 = 0 OR sensorreadingtime IS NULL").write.mode("ignore").parquet(
            os.path.join(dev_dir, "b"))
    assert rows(lake.table("ml").drop("batch_id")) == rows(zones.machine_learning_curated)


def test_line_router_routes_each_line_once(spark):
    folder = data_dir("sf0.001")
    outcomes = rows(si.stream_ingest_landing_lines(spark, folder))
    again = rows(si.stream_ingest_landing_lines(spark, folder))
    assert outcomes == again
    lines = pq.read_table(os.path.join(folder, "landing_lines.parquet")).to_pylist()
    assert sorted(r[0] for r in outcomes.elements()) == sorted(r["line_id"] for r in lines)
    lake = sz.stream_lake(spark, folder)
    for feed in schemas.FEEDS:
        assert rows(si.routed_table(lake, f"{feed}_landing")) == rows(
            getattr(ingest_plans, f"ingest_{feed}_lines")(spark, folder))


def test_feed_folder_stream_picks_up_nested_and_late_files(spark, scratch_dir):
    # Made-up device lines in a dated folder tree, one file under replay/.
    root = os.path.join(scratch_dir, "landing", "step_trainer")
    day = os.path.join(root, "2024", "03", "01")
    os.makedirs(os.path.join(day, "replay"))
    with open(os.path.join(day, "a.json"), "w") as f:
        f.write('{"sensorReadingTime":1,"serialNumber":"S","distanceFromObject":5}\n<html>\n\n')
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), "feed_folder_stream_test")
    si.run_to_completion(si.route_feed_files(si.read_feed_files_stream(spark, root), "step_trainer", lake))
    with open(os.path.join(day, "replay", "b.json"), "w") as f:
        f.write('{"SENSORREADINGTIME":"2","serialnumber":"S","distancefromobject":-1}\n')
    for _ in range(2):
        si.run_to_completion(si.route_feed_files(si.read_feed_files_stream(spark, root), "step_trainer", lake))
    typed = {(r["sensorreadingtime"], r["serialnumber"], r["distancefromobject"])
             for r in si.routed_table(lake, "step_trainer_landing").collect()}
    assert typed == {(1, "S", 5), (2, "S", -1)}
    assert si.routed_table(lake, "step_trainer_landing").count() == 2
    assert [r["value"] for r in si.routed_table(lake, "step_trainer_quarantine").collect()] == ["<html>"]


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


def test_replayed_batches_do_not_duplicate(spark, scratch_dir):
    # A crash after the outputs were written but before the batch was marked
    # committed: the restart replays the batch, and the outputs stay exact.
    folder = data_dir("sf0.001")
    lake = Lake(spark, os.path.join(scratch_dir, "lake"), "stream_replay_test")
    src = sz.read_stream(spark, folder, si.LINES_SCHEMA, "landing_lines")
    si.run_to_completion(si.ingest_lines_stream(src, lake))
    once = rows(si.routed_table(lake, si.OUTCOMES))
    _forget_last_commit(sz.checkpoint_of(lake, "landing_lines_router"))
    si.run_to_completion(si.ingest_lines_stream(sz.read_stream(spark, folder, si.LINES_SCHEMA, "landing_lines"), lake))
    assert rows(si.routed_table(lake, si.OUTCOMES)) == once

    customers = sz.read_stream(spark, folder, schemas.CUSTOMER, "customer_landing")
    sz.run_to_completion(sz.start_append(sz.customer_trusted_stream(customers), lake, "ct"))
    first = rows(lake.table("ct"))
    _forget_last_commit(sz.checkpoint_of(lake, "ct"))
    customers = sz.read_stream(spark, folder, schemas.CUSTOMER, "customer_landing")
    sz.run_to_completion(sz.start_append(sz.customer_trusted_stream(customers), lake, "ct"))
    assert rows(lake.table("ct")) == first


def test_a_batch_is_paired_in_one_join(spark):
    arrived = spark.createDataFrame([], f"{alignment.ARRIVAL}, batch_id bigint, day bigint")
    assert alignment._pairs(arrived, 3)._jdf.queryExecution().analyzed().toString().count("Join") == 1
