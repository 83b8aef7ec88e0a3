"""Identities the reports must satisfy with one another, on the sf0.01 tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from wattaudit.operators import rating, reconcile, reporting
from wattaudit.sources.tables import load_tables


def test_review_reports_agree(spark, sf01):
    t = load_tables(spark, sf01)
    recon = reconcile.reconciliation(t.monthly_consumption, t.icp_master, t.price_schedule, t.system_billing_detail).cache()
    try:
        log = reconcile.review_queue(recon)
        breakdown = reporting.exception_breakdown(log).collect()
        assert all(r.exception_count == r.overbilled_count + r.underbilled_count + r.other_count for r in breakdown)
        summary = {r.detected_issue_type: r for r in reporting.issue_type_summary(log).collect()}
        total = summary.pop("TOTAL")
        assert total.bill_count == sum(r.bill_count for r in summary.values())
        assert total.absolute_variance == sum((r.absolute_variance or Decimal(0)) for r in summary.values())
        cube = reporting.exception_cube(log).where(F.col("grouping_id") == 15).collect()
        assert len(cube) == 1 and cube[0].exception_count == total.bill_count
        matrix = defaultdict(lambda: [0, 0])
        for r in reporting.retailer_issue_matrix(recon).collect():
            matrix[r.retailer_id][0] += r.bill_count
            matrix[r.retailer_id][1] += r.review_count
        for r in reporting.retailer_kpis(recon).collect():
            assert matrix[r.retailer_id] == [r.bill_count, r.exception_count]
        for r in reporting.monthly_kpis(recon).collect():
            assert r.passed_bill_count + r.exception_count == r.bill_count
    finally:
        recon.unpersist()


def test_price_impact_reports_agree(spark, sf01):
    t = load_tables(spark, sf01)
    bills = rating.expected_bills(t.monthly_consumption, t.icp_master, t.price_schedule)
    impact = reporting.impact_by_bill(bills, t.price_schedule).cache()
    try:
        unrounded = impact.agg(F.sum("impact")).first()[0]
        monthly = impact.groupBy("billing_month").agg(F.sum("impact").alias("s")).collect()
        assert sum(r.s for r in monthly if r.s is not None) == unrounded
        totals = {r.billing_month: r for r in reporting.price_impact_totals(impact).collect()}
        assert totals[None].bill_count == sum(r.bill_count for k, r in totals.items() if k is not None)
        lines = rating.expected_lines(t.monthly_consumption, t.icp_master, t.price_schedule)
        by_component = reporting.component_price_impact(lines, t.price_schedule)
        assert by_component.count() > 0
        per_bill = {r.consumption_id: r for r in reporting.price_impact(impact).collect()}
        expected = {r.consumption_id: r.expected_delivery_charge_unrounded for r in bills.where("price_year = 2026").collect()}
        for cid, r in per_bill.items():
            if expected[cid] is not None:
                assert r.charge_at_2026_rates == expected[cid].quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    finally:
        impact.unpersist()


def test_lines_sum_to_bills(spark, sf01):
    t = load_tables(spark, sf01)
    lines = rating.expected_lines(t.monthly_consumption, t.icp_master, t.price_schedule)
    sums = {r.consumption_id: r.s for r in lines.groupBy("consumption_id").agg(F.sum("expected_charge_unrounded").alias("s")).collect()}
    bills = rating.rate_usage(t.monthly_consumption, t.icp_master, t.price_schedule).collect()
    assert len(bills) == len(sums)
    for b in bills:
        assert b.expected_delivery_charge_unrounded == sums[b.consumption_id]
