"""Command line: run any job as its own Spark application.

    python -m consentlake list
    python -m consentlake run JOB --landing FOLDER [--lake ROOT] [--out PATH]
    python -m consentlake step ZONE_TABLE --landing FOLDER --lake ROOT
    python -m consentlake merge TABLE --landing FOLDER --lake ROOT

``run`` runs any job of ``consentlake.plans`` or ``consentlake.streaming``
taking a session and a landing folder (zone jobs build their upstream tables
first).  ``step`` runs one zone job alone: it reads its upstream tables by
name from the lake, as stored by earlier applications, and replaces its own.
``merge`` merges the small files of a stored table that appends have filled.
Stored tables go to the lake (``--lake`` or the ``consentlake.lake.root``
setting, else the session's checkpoint folder); ``--out`` also writes the
result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from consentlake.plans import accounts, audits, ingest, refresh, steps, stores, zones
from consentlake.session import build_session
from consentlake.sinks.lake import Lake
from consentlake.sinks.merging import merge_small_files
from consentlake.sources.landing import read_landing
from consentlake.streaming import alignment as stream_alignment
from consentlake.streaming import ingest as stream_ingest
from consentlake.streaming import zones as stream_zones


#: Runnable jobs: functions of (spark, landing folder) that return a DataFrame.
JOBS = {
    zones: """
        customer_trusted accelerometer_trusted customers_curated step_trainer_trusted machine_learning_curated consent_gate_semi
        device_gate_semi accelerometer_trusted_no_cutoff customers_curated_no_cutoff step_trainer_trusted_no_cutoff
        machine_learning_curated_no_cutoff step_trainer_trusted_by_trusted_gate machine_learning_curated_by_trusted_gate
        owner_scoped_alignment align_nearest_readings device_consent_cutoff machine_learning_curated_sql""",
    audits: """
        audit_pre_consent audit_inactive_customers audit_gate_loss audit_reused_serials audit_join_fanout audit_bad_birthdays
        readings_at_consent audit_repeated_emails audit_case_mismatched_users audit_orphan_readings audit_unknown_serials
        duplicate_readings_report audit_device_pre_consent audit_cross_owner_pairs pseudonymity_audit alignment_hot_instants
        consent_coverage_per_customer training_rows_per_device estimate_alignment_rows audit_null_keys rule_drop_report
        table_row_counts row_count_contract forbidden_columns consent_not_null_check missing_consent_count
        customers_without_consent preview_rows consenting_emails audit_withdrawn_consent alignment_coverage_per_device
        audit_readings_before_registration consent_cutoff_drop_reasons device_gate_drop_reasons""",
    accounts: "consent_changes repair_device_links",
    steps: "step_detection_model step_feature_windows",
    ingest: """
        ingest_customer_lines ingest_accelerometer_lines ingest_step_trainer_lines quarantine_malformed_lines scan_json_recursive
        profile_json_keys landing_file_inventory late_arrivals arrival_lag_profile register_landing_tables""",
    stores: """
        landing_to_training_run training_run_from_feeds sink_json_append sink_schema_update sink_partitioned sink_replace
        erase_customers erase_all_zones erase_linked_accounts latest_customer_per_email erasure_audit_trail""",
    refresh: "refresh_from_landing",
    stream_zones: "stream_customer_trusted stream_accelerometer_trusted stream_step_trainer_trusted",
    stream_alignment: "stream_training_alignment stream_step_detection",
    stream_ingest: "stream_ingest_landing_lines",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every runnable job by its name."""
    return {name: getattr(module, name) for module, names in JOBS.items() for name in names.split()}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="consentlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--landing", required=True, help="folder holding the landing tables")
    run.add_argument("--lake", help="root folder of the lake (shared storage on a cluster)")
    run.add_argument("--out", help="also write the result as Parquet here")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--expected", action="append", default=[], metavar="TABLE=ROWS",
                     help="row_count_contract: a table's expected row count; may be repeated")
    run.add_argument("--run-id", help="landing_to_training_run: resume the run of this name after its last stored table")
    run.add_argument("--stored", action="store_true",
                     help="audits read the zone tables stored in the lake instead of recomputing them")
    step = sub.add_parser("step", help="run one zone job over stored upstream tables")
    step.add_argument("table", choices=zones.JOB_ORDER)
    step.add_argument("--landing", required=True)
    step.add_argument("--lake", required=True)
    step.add_argument("--master")
    merge = sub.add_parser("merge", help="merge the small files of a stored, partitioned table")
    merge.add_argument("table")
    merge.add_argument("--landing", required=True)
    merge.add_argument("--lake", required=True)
    merge.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "merge":
        spark = build_session(f"consentlake-merge-{args.table}", master=args.master, conf={"consentlake.lake.root": args.lake})
        merge_small_files(Lake.for_source(spark, args.landing), args.table).show(1000, truncate=False)
        return 0

    if args.command == "step":
        spark = build_session(f"consentlake-{args.table}", master=args.master,
                              conf={"consentlake.lake.root": args.lake})
        lake = Lake.for_source(spark, args.landing)
        done = set(zones.JOB_ORDER[: zones.JOB_ORDER.index(args.table)])
        out = zones.run_jobs(lake, read_landing(spark, args.landing), upto=args.table, skip=done)
        print(f"{lake.qualified(args.table)}: {out.count()} rows")
        return 0

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job}; see `python -m consentlake list`", file=sys.stderr)
        return 2
    conf = {"consentlake.lake.root": args.lake} if args.lake else {}
    if args.stored:
        conf[audits.ZONES_CONF] = "stored"
    spark = build_session(f"consentlake-{args.job}", master=args.master, conf=conf)
    more = {}
    if args.expected:
        more["expected"] = {table: int(rows) for table, rows in (pair.split("=") for pair in args.expected)}
    if args.run_id:
        more["run_id"] = args.run_id
    if unknown := set(more) - set(inspect.signature(available[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = available[args.job](spark, args.landing, **more)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
