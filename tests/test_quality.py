"""Each data-quality check passes on clean input and fails on input made to break it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests import fixtures as fx

APRIL = (dt.date(2026, 4, 1), dt.date(2026, 4, 30))


def _counts(report):
    return {r.test_id: r.failure_count for r in report.collect()}


def test_published_rates_and_reporting_counts(spark, sf001):
    from dataclasses import replace
    from decimal import Decimal

    from tests import fixtures as fx
    from wattaudit.config import DEFAULT_RULES
    from wattaudit.operators import rating, reporting
    from wattaudit.plans import jobs, publish

    for rate, missing in (("0.90", 0), ("0.91", 1)):
        announced = replace(DEFAULT_RULES, published_rates=((2026, "URESUFXD", Decimal(rate)), (2025, "URESUFXD", Decimal("0.75"))))
        assert publish.published_rate_check(fx.tariff(spark), announced).first().failure_count == missing

    recon = jobs._recon(spark, sf001, DEFAULT_RULES).persist()
    consumption, icps, prices = jobs._rating_inputs(spark, sf001)
    impact = reporting.impact_by_bill(rating.expected_bills(consumption, icps, prices), prices)
    kpis = [k(recon) for k in (reporting.monthly_kpis, reporting.retailer_kpis, reporting.category_kpis)]

    def failed(impact, kpis) -> set[str]:
        wanted = ("P02", "P07M", "P07R", "P07C")
        return {r.test_id for r in publish.reporting_checks(recon, impact, *kpis).collect() if r.test_id in wanted and r.test_status == "FAIL"}

    assert failed(impact, kpis) == set()
    assert failed(impact.where("billing_month <> '2026-05'"), [k.limit(1) for k in kpis]) == {"P02", "P07M", "P07R", "P07C"}
