"""A run ledger: an append-only Parquet folder recording each step's state.

Multi-step jobs record a step after its table is stored, so a stopped run can
be resumed with the same run id and skip what is already stored.  The ledger
is plain files in the lake folder, not a catalog table, so a new application
finds it without declaring anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from consentlake.sinks.lake import Lake

LEDGER = "_job_runs"
SCHEMA = "run_id string, step string, state string, detail string, recorded_at timestamp"


class RunLedger:
    """States of the steps of multi-step runs, kept in the lake."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.path = lake.location(LEDGER)

    def record(self, run_id: str, step: str, state: str, detail: str = "") -> None:
        """Append one state of one step; ``detail`` carries any text the step needs back."""
        row = [(run_id, step, state, detail, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.lake.spark.createDataFrame(row, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def states(self, run_id: str) -> dict[str, tuple[str, str]]:
        """Latest (state, detail) of each step of one run.

        The ledger holds a few rows per run, so they are read on the driver.
        """
        try:
            ledger = self.lake.spark.read.schema(SCHEMA).parquet(self.path)
            rows = ledger.where(F.col("run_id") == run_id).orderBy("recorded_at").collect()
        except AnalysisException:
            return {}
        return {r["step"]: (r["state"], r["detail"]) for r in rows}
