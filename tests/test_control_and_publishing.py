"""Control test scores, the defect ledger's identities, month reruns and publishing gates."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from wattaudit.operators import rating
from wattaudit.plans import jobs, publish
from wattaudit.sources.tables import load_tables


def test_control_test_recovers_every_defect(spark, sf001):
    rows = {r.defect_type: r for r in jobs.control_test(spark, sf001).collect()}
    assert len(rows) == 5
    for r in rows.values():
        assert (r.injected_bills, r.detected_bills, r.correctly_classified, r.false_positives, r.false_negatives) == (10, 10, 10, 0, 0)


def test_defect_ledger_identities(spark, sf001):
    ledger = jobs.defect_ledger(spark, sf001).collect()
    assert len(ledger) == 50 and len({r.consumption_id for r in ledger}) == 50
    assert sorted(r.exception_id for r in ledger) == [f"INJ{i:03d}" for i in range(1, 51)]
    charges = {(r.consumption_id, r.component_name): r.expected_charge_unrounded for r in jobs.expected_lines(spark, sf001).collect()}
    repeated = set()
    for r in ledger:
        if r.injected_exception_type == "CALCULATION_ERROR":
            assert r.injected_financial_impact == Decimal("5.25000")
        elif r.injected_exception_type == "DUPLICATE_CONSUMPTION":
            component = "Peak" if abs(charges[r.consumption_id, "Peak"]) > Decimal("0.01") else "Fixed Daily Charge"
            repeated.add(component)
            assert r.system_billed_amount_unrounded - r.expected_delivery_charge_unrounded == charges[r.consumption_id, component]
        assert abs(r.injected_financial_impact) > Decimal("0.01")
    # One of these bills has no Peak usage.
    assert repeated == {"Peak", "Fixed Daily Charge"}


def test_control_test_publishes_lines_ledger_and_report(spark, sf001, scratch):
    result = publish.publish_control_test(load_tables(spark, sf001), os.path.join(scratch, "ct"))
    for key in ("billed_lines", "defect_ledger", "detection", "checks"):
        assert os.path.isdir(result.outputs[key]), key
    ids = {c["test_id"]: c for c in result.checks}
    assert {"S01", "S02", "R10"} <= set(ids) and not result.failed
    # Each new check fails once what it reads is wrong.
    ledger, built = (spark.read.parquet(result.outputs[key]) for key in ("defect_ledger", "billed_lines"))
    bills, targets = built.select("consumption_id").distinct(), ledger.withColumnRenamed("injected_exception_type", "defect_type")
    fewer = built.where(F.col("consumption_id") != ledger.first().consumption_id)
    population = [c for check in publish.built_population_checks(bills, fewer, targets) for c in check.collect()]
    assert all(c.failure_count > 0 for c in population) and len(population) == 2
    shifted = ledger.select("consumption_id", (F.col("injected_financial_impact") + Decimal("0.00001")).alias("billing_variance_unrounded"))
    assert publish.detected_impact_check(ledger, shifted).first().failure_count == 50


def test_targets_are_repeatable_and_disjoint(spark, sf001):
    a = sorted(jobs.defect_targets(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(jobs.defect_targets(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len({r.consumption_id for r in a}) == len(a) == 50


def test_rerun_replaces_only_the_month(spark, sf001, scratch):
    cutoff, month = "2026-04-01 00:00:00", "2026-02"
    out = sorted(jobs.rerun_billing_month(spark, sf001, os.path.join(scratch, "pub"), cutoff, month).collect())
    tables = load_tables(spark, sf001)
    early = tables.monthly_consumption.where(F.col("received_at") < F.to_timestamp(F.lit(cutoff)))
    prior = rating.rate_usage(early, tables.icp_master, tables.price_schedule).where(F.col("billing_month") != month)
    rerun = rating.rate_usage(tables.monthly_consumption, tables.icp_master, tables.price_schedule).where(F.col("billing_month") == month)
    assert out == sorted(prior.unionByName(rerun).collect())
    assert os.path.isdir(os.path.join(scratch, "pub", "expected_lines", f"billing_month={month}"))


def test_rating_gate_writes_evidence_and_blocks(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    strict = publish.publish_rating(tables, os.path.join(scratch, "strict"), blocking=None)
    assert not strict.published and os.path.isdir(strict.outputs["checks"])
    assert not os.path.exists(os.path.join(scratch, "strict", "expected_bills"))
    relaxed = publish.publish_rating(tables, os.path.join(scratch, "relaxed"))
    assert relaxed.published and os.path.isdir(relaxed.outputs["expected_bills"])


def test_full_audit_stops_at_the_first_failed_gate(spark, sf001, scratch):
    report = jobs.full_audit_run(spark, sf001, os.path.join(scratch, "audit")).collect()
    stages = [r.stage for r in report]
    assert stages[0] == "tariffs"
    failed = [r.stage for r in report if not r.stage_published]
    assert failed and set(stages) <= set(publish.STAGES[: publish.STAGES.index(failed[0]) + 1])


def test_reconciliation_reporting_and_parity_stages_write_their_outputs(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    out = os.path.join(scratch, "stages")
    recon = publish.publish_reconciliation(tables, out)
    assert recon.published
    assert os.path.isdir(recon.outputs["billing_reconciliation"]) and os.path.isdir(recon.outputs["billing_exception_log"])
    ids = {c["test_id"]: c for c in recon.checks}
    assert ids["R09"]["failure_count"] == 0 and ids["R12"]["failure_count"] == 0
    written_recon = spark.read.parquet(recon.outputs["billing_reconciliation"])
    unpriced_matched = written_recon.where(
        "presence = 'both' AND (expected_delivery_charge_unrounded IS NULL OR billing_variance_unrounded IS NULL)"
    ).count()
    assert ids["R11"]["failure_count"] == unpriced_matched
    reporting = publish.publish_reporting(tables, out)
    assert {c["test_id"] for c in reporting.checks} >= {"P03", "P04M", "P05R", "P08", "P09", "P10"}
    assert all(c["failure_count"] == 0 for c in reporting.checks if c["test_id"] in ("P04M", "P05M", "P08", "P09"))
    assert reporting.published
    for name in ("pricing_impact_analysis", "revenue_monthly_summary", "retailer_performance_summary", "category_performance_summary"):
        assert spark.read.parquet(reporting.outputs[name]).count() > 0
    parity = publish.publish_sql_parity(spark, tables, out)
    assert os.path.isdir(parity.outputs["checks"])
    written = spark.read.parquet(recon.outputs["billing_exception_log"]).count()
    assert written == sum(1 for _ in spark.read.parquet(recon.outputs["billing_reconciliation"]).where("validation_status = 'REVIEW'").collect())


def test_full_audit_runs_every_stage_when_inputs_do_not_block(spark, sf001, scratch):
    report = jobs.full_audit_run(spark, sf001, os.path.join(scratch, "audit-all"), input_blocking=set()).collect()
    stages = []
    for r in report:
        if r.stage not in stages:
            stages.append(r.stage)
    assert stages == ["tariffs", "inputs", "rating", "reconciliation", "reporting", "sql_parity"]
    inputs = [r for r in report if r.stage == "inputs"]
    assert any(r.test_status == "FAIL" for r in inputs) and all(r.stage_published for r in inputs)


def test_a_rerun_month_without_bills_is_emptied(spark, scratch):
    from wattaudit.plans.workspace import replace_month, write_table

    path = os.path.join(scratch, "bills")
    rows = spark.createDataFrame([("a", "2026-01"), ("b", "2026-02")], "consumption_id string, billing_month string")
    write_table(rows, path, "billing_month")
    replace_month(rows.where("false"), path, "2026-02")
    assert [r.consumption_id for r in spark.read.schema(rows.schema).parquet(path).collect()] == ["a"]


def test_the_control_test_reconciles_its_bills_once(spark, sf001, scratch, monkeypatch):
    kept, check = [], publish.detected_impact_check
    monkeypatch.setattr(publish, "detected_impact_check", lambda ledger, recon: kept.append(recon.storageLevel.useMemory) or check(ledger, recon))
    assert jobs.control_test(spark, sf001, scratch).count() == 5
    assert kept == [True]
