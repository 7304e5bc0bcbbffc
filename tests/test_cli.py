"""Each zone job runs alone as its own application over stored tables."""

from __future__ import annotations

import os
import subprocess
import sys

from consentlake.plans import zones as plans
from consentlake.sinks.lake import Lake
from consentlake.sources.landing import read_landing
from tests.conftest import data_dir, rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_run_one_application_each(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lake_root = os.path.join(scratch_dir, "lake")
    env = dict(os.environ, PYTHONPATH=REPO)
    for table in plans.JOB_ORDER:
        done = subprocess.run(
            [sys.executable, "-m", "consentlake", "step", table, "--landing", folder, "--lake", lake_root,
             "--master", "local[2]"],
            cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600,
        )
        assert done.returncode == 0, done.stderr[-2000:]
        assert f"`{table}`" in done.stdout
    stored = Lake(spark, lake_root, Lake.for_source(spark, folder).database).table("machine_learning_curated")
    assert rows(stored) == rows(plans.build_zones(read_landing(spark, folder)).machine_learning_curated)
