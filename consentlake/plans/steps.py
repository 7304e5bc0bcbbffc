"""The step-detection jobs: train on labelled training rows, store the model, score all rows."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import steps
from consentlake.operators.motion import motion_windows
from consentlake.operators.zones import align_by_owner
from consentlake.plans.zones import ZONE_CTES, build_zones, run_jobs
from consentlake.schemas import TRAINING_COLUMNS
from consentlake.sinks.lake import Lake
from consentlake.sinks.ledger import RunLedger
from consentlake.sources.landing import read_landing, read_table

MODEL = "step_detector"


def detect_steps(lake: Lake, training: DataFrame, labels: DataFrame) -> DataFrame:
    """Train the detector, store it, and score every training row.

    Tables ``step_probabilities`` (the result) and ``step_detection_quality`` (on held-out
    devices) are stored as well. Each model has a folder of its own; the ledger names the
    latest, so another application can load it while a new one is trained.
    """
    labelled = training.join(steps.agreed_labels(labels), ["serialnumber", "sensorreadingtime"], "left")
    rows = lake.replace(labelled.select(*TRAINING_COLUMNS, "is_step"), "step_training_rows")
    rows = steps.hold_out(rows)
    model = steps.train(rows.where("is_step is not null and not held_out"))
    folder = ""
    if model is not None:
        folder = f"{lake.location('_models')}/{uuid.uuid4().hex}"
        model.write().save(folder)
    RunLedger(lake).record(MODEL, "trained", "done", folder)
    scored = lake.replace(steps.score(model, rows), "step_probabilities")
    lake.replace(steps.quality(scored), "step_detection_quality")
    return scored


def step_detection_model(spark: SparkSession, landing: str) -> DataFrame:
    """Build the training table, learn to tell steps from it, and score all its rows."""
    lake = Lake.for_source(spark, landing)
    return detect_steps(lake, run_jobs(lake, read_landing(spark, landing)), read_table(spark, landing, "step_labels"))


def load_detector(spark: SparkSession, landing: str) -> PipelineModel | None:
    """The latest stored detector, trained first if there is none yet; None if the labels
    could not train one."""
    ledger = RunLedger(Lake.for_source(spark, landing))
    if "trained" not in ledger.states(MODEL):
        step_detection_model(spark, landing)
    folder = ledger.states(MODEL)["trained"][1]
    return PipelineModel.load(folder) if folder else None


def step_feature_windows(spark: SparkSession, landing: str) -> DataFrame:
    """Movement and distances in the two seconds up to each owner-aligned device reading, with its label."""
    feeds = read_landing(spark, landing)
    zones = build_zones(feeds)
    anchors = align_by_owner(zones.step_trainer_trusted, zones.customers_curated, zones.accelerometer_trusted)
    windows = motion_windows(anchors, feeds.step_trainer, zones.customers_curated, zones.accelerometer_trusted)
    return windows.join(steps.agreed_labels(read_table(spark, landing, "step_labels")), ["serialnumber", "sensorreadingtime"], "left")


# --- reference SQL (DuckDB) ---------------------------------------------------

STEP_FEATURE_WINDOWS_SQL = f"""
WITH {ZONE_CTES},
o AS (SELECT DISTINCT serialnumber AS s, email FROM customers_curated WHERE serialnumber IS NOT NULL),
p AS (SELECT o.s, a."timestamp" AS t, sqrt(x * x + y * y + z * z) AS m
      FROM (SELECT DISTINCT "user", "timestamp", x, y, z FROM accelerometer_trusted) a JOIN o ON o.email = a."user"),
d AS (SELECT DISTINCT serialnumber AS s, sensorreadingtime AS t, distancefromobject AS cm FROM step_trainer_landing),
k AS (SELECT DISTINCT d.s, d.t FROM d JOIN p ON d.s = p.s AND d.t = p.t),
f AS (SELECT k.s, k.t, count(p.t) AS n, avg(m) AS mean, min(m) AS low, max(m) AS high
      FROM k JOIN p ON p.s = k.s AND p.t > k.t - 2000 AND p.t <= k.t GROUP BY k.s, k.t),
g AS (SELECT k.s, k.t, count(d.t) AS n, avg(nullif(cm, -1)) AS mean
      FROM k JOIN d ON d.s = k.s AND d.t > k.t - 2000 AND d.t <= k.t GROUP BY k.s, k.t),
l AS (SELECT serialnumber AS s, sensorreadingtime AS t, min(is_step) AS is_step FROM step_labels
      WHERE is_step IS NOT NULL GROUP BY 1, 2 HAVING min(is_step) = max(is_step))
SELECT s, t, f.n, g.n, f.mean, f.low, f.high, g.mean, l.is_step FROM f JOIN g USING (s, t) LEFT JOIN l USING (s, t)
"""
