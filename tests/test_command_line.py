"""The command line lists every job and writes a job's result."""

from __future__ import annotations

import os

from wattaudit.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "reconcile_billing" in out and "rate_usage" in out
    assert len(job_names()) >= 60


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "bills")
    assert main(["run", "rate_usage", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "monthly_consumption.parquet")).select("consumption_id").distinct().count()


def test_publish_writes_a_stage_and_its_report(spark, sf001, scratch):
    assert main(["publish", "reconciliation", sf001, scratch]) == 0
    assert spark.read.parquet(f"{scratch}/billing_exception_log").count() > 0
    assert spark.read.option("header", True).csv(f"{scratch}/checks/reconciliation").where("test_id = 'R09'").count() == 1
    assert main(["publish", "inputs", sf001, scratch]) == 1  # the tables hold repeated connections
