"""Command line: list the jobs, run one, or publish a stage's tables and check report.

    python -m wattaudit list
    python -m wattaudit run reconcile_billing /data/billing --out /data/out/reconciliation
    python -m wattaudit run exception_log /data/billing --show 20
    python -m wattaudit publish rating /data/billing /data/out

A run writes the job's result as Parquet to ``--out`` (overwriting it), or
prints its first rows with ``--show``. The session comes from
``spark-submit`` or the environment; set ``spark.checkpoint.dir`` there for
jobs that number rows or keep state. ``publish`` prints the failed checks and
exits with 1 when they kept the stage from publishing.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattaudit.plans import jobs
from wattaudit.plans.publish import STAGES, publish_stage
from wattaudit.sources.tables import load_tables


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattaudit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables", help="folder holding <table>.parquet for the five inputs")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="folder to write the result to, as Parquet")
    target.add_argument("--show", type=int, help="print this many rows instead of writing")
    publish = sub.add_parser("publish", help="run one stage: write its check report and, if that allows, its tables")
    publish.add_argument("stage", choices=(*STAGES, "control_test"))
    publish.add_argument("tables", help="folder holding <table>.parquet for the five inputs")
    publish.add_argument("out", help="folder to write to")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = inspect.getdoc(getattr(jobs, name)) or ""
            print(f"{name:28s} {doc.splitlines()[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    if args.command == "publish":
        spark = SparkSession.builder.appName(f"wattaudit-{args.stage}").getOrCreate()
        outcome = publish_stage(spark, args.stage, load_tables(spark, args.tables), args.out)
        for check in outcome.failed:
            print(f"{check['test_id']}  {check['test_name']}: {check['failure_count']}")
        return 0 if outcome.published else 1

    spark = SparkSession.builder.appName(f"wattaudit-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
