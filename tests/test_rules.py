"""Rating, reconciliation and triage rules on small hand-built bills, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from wattaudit.config import DEFAULT_RULES
from wattaudit.functions import expressions as ex
from wattaudit.operators import billed, rating, reconcile, reporting, scenarios, tariffs

APRIL = (dt.date(2026, 4, 1), dt.date(2026, 4, 30))
WORKED_BANDS = (100, 120, 150, 80, 25)


@pytest.fixture(scope="module")
def worked(spark):
    prices = fx.tariff(spark)
    icps = fx.master(spark, [("ICP1", "RET001", "RES")])
    feed = fx.usage(spark, [fx.reading("ICP1", *APRIL, WORKED_BANDS)])
    return feed, icps, prices


def test_worked_bill_total_and_lines(spark, worked):
    bill = rating.rate_usage(*worked).collect()[0]
    assert bill.expected_delivery_charge_unrounded == Decimal("63.59690000")
    assert bill.expected_delivery_charge == Decimal("63.60")
    assert bill.component_count == 6 and bill.price_year == 2026
    lines = {r.component_name: r.expected_charge_unrounded for r in rating.expected_lines(*worked).collect()}
    assert lines == {
        "Fixed Daily Charge": Decimal("22.716"),
        "Weekend": Decimal("4.5"),
        "Peak": Decimal("20.7012"),
        "Shoulder": Decimal("15.0165"),
        "Off Peak": Decimal("0.6632"),
        "Super Off Peak": Decimal("0"),
    }


def test_worked_bill_price_impact(spark, worked):
    feed, icps, prices = worked
    impact = reporting.price_impact(reporting.impact_by_bill(rating.expected_bills(feed, icps, prices), prices)).collect()[0]
    assert impact.charge_at_2025_rates == Decimal("55.10850")
    assert impact.price_change_impact == Decimal("8.48840")
    assert impact.price_change_impact_pct == Decimal("15.40")


@pytest.mark.parametrize(
    "defect, variance, direction, band",
    [
        ("OLD_PRICE_APPLIED", "-8.4884", "Underbilled", "Medium"),
        ("WRONG_PRICE_CATEGORY", "3.3136", "Overbilled", "Low"),
        ("INCORRECT_ICP_DAYS", "1.5144", "Overbilled", "Low"),
        ("DUPLICATE_CONSUMPTION", "20.7012", "Overbilled", "High"),
        ("CALCULATION_ERROR", "5.25", "Overbilled", "Medium"),
    ],
)
def test_each_defect_on_the_worked_bill(spark, worked, defect, variance, direction, band):
    feed, icps, prices = worked
    priced = rating.priced_readings(feed, icps, prices)
    bills = rating.expected_bills_from_priced(priced)
    built = scenarios.as_billed_lines(rating.lines_from_priced(priced))
    target = spark.createDataFrame([(bills.first().consumption_id, defect)], "consumption_id string, defect_type string")
    lines = scenarios.inject_defects(built, target, tariffs.tariff_lookup(prices))
    expected = bills.select("consumption_id", "icp_id", "retailer_id", "price_category_code", "billing_month",
                            "billing_period_start", "price_year", "expected_delivery_charge_unrounded",
                            "expected_delivery_charge", "total_kwh")
    recon = reconcile.reconcile_frames(expected, billed.billed_bills(lines))
    row = reconcile.review_queue(recon).collect()[0]
    assert row.billing_variance_unrounded == Decimal(variance)
    assert row.variance_direction == direction
    assert row.priority == band
    assert row.detected_issue_type == defect


def test_half_up_rounding_and_tolerance(spark):
    df = spark.createDataFrame(
        [(Decimal(v),) for v in ("0.125", "-0.125", "0.01", "-0.01", "0.01000001", "-0.01000001")],
        "v decimal(23,8)",
    )
    rows = df.select(
        ex.cents(F.col("v")).alias("c"),
        ex.validation_status(F.col("v"), DEFAULT_RULES.variance_tolerance).alias("s"),
        ex.variance_direction(F.col("v"), DEFAULT_RULES.variance_tolerance).alias("d"),
    ).collect()
    assert [r.c for r in rows] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.01"), Decimal("-0.01")]
    assert [r.s for r in rows] == ["REVIEW", "REVIEW", "PASS", "PASS", "REVIEW", "REVIEW"]
    assert [r.d for r in rows[2:]] == ["No material variance", "No material variance", "Overbilled", "Underbilled"]


def test_priority_bands_use_rounded_amounts(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("5.004", "5.005", "20.004", "20.005")], "v decimal(23,8)")
    got = [r.p for r in df.select(ex.priority(ex.cents(F.abs("v")), Decimal("5"), Decimal("20")).alias("p")).collect()]
    assert got == ["Low", "Medium", "Medium", "High"]


def _line(line_id, cid, component, qty, price, charge, days=30, applied_year=2026, expected_year=2026, cat="RES"):
    return (line_id, cid, "ICP1", "RET001", "2026-04", dt.date(2026, 4, 1), dt.date(2026, 4, 30), days, component,
            cat, expected_year, cat, applied_year, "CODE", Decimal(qty), Decimal(price), Decimal(charge),
            dt.datetime(2026, 5, 3))


def test_duplicate_zero_rate_line_passes_but_is_labelled(spark):
    rows = [_line(1, "B1", "Super Off Peak", "25", "0", "0"), _line(2, "B1", "Super Off Peak", "25", "0", "0"),
            _line(3, "B1", "Peak", "10", "0.1", "1")]
    flags = billed.classify_root_cause(fx.billed(spark, rows)).collect()[0]
    assert flags.duplicate_flag and flags.detected_issue_type == "DUPLICATE_CONSUMPTION"


def test_precedence_calculation_error_over_duplicate(spark):
    rows = [_line(1, "B1", "Peak", "10", "0.1", "1"), _line(2, "B1", "Peak", "10", "0.1", "1.5")]
    flags = billed.classify_root_cause(fx.billed(spark, rows)).collect()[0]
    assert flags.duplicate_flag and flags.calculation_error_flag
    assert flags.detected_issue_type == "CALCULATION_ERROR"


def test_redelivered_line_is_not_a_duplicate_and_gap_boundary(spark):
    rows = [
        _line(1, "B1", "Peak", "10", "0.1", "1"),
        _line(1, "B1", "Peak", "10", "0.1", "1"),
        _line(2, "B1", "Shoulder", "10", "0.1", "1.00001"),
        _line(3, "B2", "Shoulder", "10", "0.1", "1.0000101"),
    ]
    detail = fx.billed(spark, rows)
    assert billed.detect_duplicate_lines(detail).count() == 0
    flagged = {r.consumption_id: r for r in billed.detect_calculation_error(detail).collect()}
    assert set(flagged) == {"B2"} and flagged["B2"].max_gap == Decimal("0.00001010")
    totals = billed.billed_totals(detail).collect()[0]
    assert totals.system_line_count == 2 and totals.system_billed_amount_unrounded == Decimal("2.00001")


def test_null_safe_detectors(spark):
    rows = [
        _line(1, "B1", "Peak", "10", "0.1", "1", expected_year=None),
        _line(2, "B2", "Peak", "10", "0.1", "1", expected_year=None, applied_year=None),
    ]
    flagged = billed.detect_old_price(fx.billed(spark, rows))
    assert [r.consumption_id for r in flagged.collect()] == ["B1"]


def test_one_sided_bills_are_reviewed_with_null_variance(spark, worked):
    feed, icps, prices = worked
    extra = fx.billed(spark, [_line(9, "ORPHAN-202604", "Peak", "10", "0.1", "1")])
    recon = reconcile.reconciliation(feed, icps, prices, extra)
    rows = {r.consumption_id: r for r in recon.collect()}
    assert rows["ORPHAN-202604"].presence == "billed_only"
    assert rows["ICP1-202604"].presence == "expected_only"
    for r in rows.values():
        assert r.validation_status == "REVIEW" and r.billing_variance_unrounded is None and r.variance_direction is None


def test_period_crossing_the_change_is_kept_and_flagged(spark):
    prices = fx.tariff(spark)
    icps = fx.master(spark, [("ICP1", "RET001", "RES")])
    feed = fx.usage(spark, [fx.reading("ICP1", dt.date(2026, 3, 15), dt.date(2026, 4, 14), WORKED_BANDS, month="2026-03")])
    bill = rating.rate_usage(feed, icps, prices).collect()[0]
    assert bill.price_year == 2025 and bill.component_count == 6
    assert not any(r.price_effective_for_period for r in rating.expected_lines(feed, icps, prices).collect())
    version = tariffs.price_version(feed, prices).collect()[0]
    assert version.crosses_change and not version.period_covered
    assert rating.effective_price_join(feed, icps, prices).count() == 0


def test_unknown_and_conflicting_connections_stay_unpriced(spark):
    prices = fx.tariff(spark)
    icps = fx.master(spark, [("ICP1", "RET001", "RES"), ("ICP2", "RET001", "RES"), ("ICP2", "RET002", "RSC"), ("ICP3", "RET001", " res")])
    feed = fx.usage(spark, [fx.reading(i, *APRIL, WORKED_BANDS) for i in ("ICP1", "ICP2", "ICP3", "ICP9")])
    bills = {r.icp_id: r for r in rating.rate_usage(feed, icps, prices).collect()}
    assert bills["ICP1"].component_count == 6
    for icp in ("ICP2", "ICP9"):
        assert bills[icp].retailer_id is None and bills[icp].expected_delivery_charge_unrounded is None
    assert bills["ICP3"].price_category_code == " res" and bills["ICP3"].component_count == 0


def test_null_band_is_skipped_not_zeroed_in_counts(spark):
    prices = fx.tariff(spark)
    icps = fx.master(spark, [("ICP1", "RET001", "RES")])
    feed = fx.usage(spark, [fx.reading("ICP1", *APRIL, (100, None, 150, 80, 25))])
    bill = rating.rate_usage(feed, icps, prices).collect()[0]
    assert bill.component_count == 6
    assert bill.expected_delivery_charge_unrounded == Decimal("63.5969") - Decimal("20.7012")


def test_latest_reading_wins(spark):
    prices = fx.tariff(spark)
    icps = fx.master(spark, [("ICP1", "RET001", "RES")])
    first = fx.reading("ICP1", *APRIL, (1, 1, 1, 1, 1), received=dt.datetime(2026, 5, 2))
    later = fx.reading("ICP1", *APRIL, WORKED_BANDS, received=dt.datetime(2026, 6, 2))
    feed = fx.usage(spark, [later, first, first])
    bills = rating.rate_usage(feed, icps, prices).collect()
    assert len(bills) == 1 and bills[0].expected_delivery_charge == Decimal("63.60")


def test_tariff_change_edge_cases(spark):
    rows = fx.tariff_rows()
    # Made-up changes: a zero price that stays zero, one that becomes non-zero,
    # a component only in the new version and one only in the old.
    changed = []
    for r in rows:
        r = list(r)
        if r[5] == "URES" and r[6] == "Super Off Peak" and r[0] == 2026:
            r[11] = Decimal("0.01")
        changed.append(tuple(r))
    extra_new = list(changed[-1]); extra_new[6] = "Night"; extra_new[7] = "RSCCN"
    extra_old = list(changed[0]); extra_old[6] = "Evening"; extra_old[7] = "URESUEV"
    df = fx.tariff(spark, changed + [tuple(extra_new), tuple(extra_old)])
    out = {(r.price_category_code, r.component_name): r for r in tariffs.tariff_change_analysis(df).collect()}
    assert out[("RES", "Super Off Peak")].price_change_pct == Decimal("0.00")
    assert out[("URES", "Super Off Peak")].price_change_pct is None
    assert out[("RSC", "Night")].component_status == "New"
    assert out[("URES", "Evening")].component_status == "Discontinued"
    assert out[("URES", "Fixed Daily Charge")].price_change_pct == Decimal("20.00")


def test_dates_in_no_version_or_two(spark):
    rows = fx.tariff_rows()
    overlap = [tuple(list(r[:2]) + [dt.date(2026, 4, 10)] + list(r[3:])) if r[0] == 2025 else r for r in rows]
    df = fx.tariff(spark, overlap)
    feed = fx.usage(spark, [fx.reading("ICP1", dt.date(2025, 3, 1), dt.date(2025, 3, 31), WORKED_BANDS),
                            fx.reading("ICP1", dt.date(2026, 4, 5), dt.date(2026, 4, 30), WORKED_BANDS)])
    status = {r.as_of_date: r.status for r in tariffs.price_as_of(feed, df).collect()}
    assert status[dt.date(2025, 3, 1)] == "NONE"
    assert status[dt.date(2026, 4, 5)] == "SEVERAL"
    assert status[dt.date(2026, 3, 31)] == "OK"


def test_percentages_are_rounded_once(spark):
    from pyspark.sql import functions as F

    from wattaudit.functions.expressions import percent, sql_percent

    cases = [("12.3449996", "100", "12.34"), ("1", "20001", "0.00"), ("-12.345", "100", "-12.35"), ("12.345", "-100", "-12.35"), ("0", "5", "0.00"), ("1", "0", None), (None, "3", None), ("2", "3", "66.67")]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n string, d string").selectExpr("cast(n as decimal(22,8)) n", "cast(d as decimal(22,8)) d")
    rows = df.select(percent(F.col("n"), F.col("d")).alias("a"), F.expr(sql_percent("n", "d")).alias("b")).collect()
    expected = [None if e is None else Decimal(e) for *_, e in cases]
    assert [r.a for r in rows] == expected and [r.b for r in rows] == expected
