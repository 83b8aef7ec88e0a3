"""Revenue walks, corrections and the quarantine outputs on small made-up tables, with amounts worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests import fixtures as fx
from wattaudit.operators import rating, reconcile, revenue
from wattaudit.plans.publish import publish_quarantine, publish_revenue_bridge
from wattaudit.sources.tables import RETAILER_BILLING_TERMS

MARCH = (dt.date(2026, 3, 1), dt.date(2026, 3, 31))
APRIL = (dt.date(2026, 4, 1), dt.date(2026, 4, 30))
PEAK_ONLY = (0, 100, 0, 0, 0)


def billed_line(number: int, bill: str, component: str, quantity: str, price: str, charge: str | None = None, days: int = 30, category: str = "RES") -> tuple:
    icp, month = bill.split("-")
    amount = D(charge) if charge else D(quantity) * D(price)
    return (
        number, bill, icp, "RET001", f"{month[:4]}-{month[4:]}", *APRIL, days, component, category, 2026, category, 2026, "code", D(quantity), D(price), amount,
        dt.datetime(2026, 5, 4),
    )


def april_lines(bill: str, first: int = 1) -> list[tuple]:
    prices = fx.DELIVERY_PRICES[2026, "RES"]
    quantities = ("30", "0", "100", "0", "0", "0")
    return [billed_line(first + i, bill, name, q, p) for i, ((name, *_), q, p) in enumerate(zip(fx.COMPONENT_CODES, quantities, prices))]


def recon_inputs(spark, readings, lines, icps=("ICP1", "ICP2", "ICP3")):
    master = fx.master(spark, [(i, "RET001", "RES") for i in icps])
    return fx.usage(spark, readings), master, fx.tariff(spark), fx.billed(spark, lines)


def test_bridge_names_every_bill_and_adds_up(spark, scratch):
    readings = [fx.reading(i, *APRIL, PEAK_ONLY) for i in ("ICP1", "ICP2", "ICP8")]
    wrong = april_lines("ICP1-202604")
    wrong[2] = billed_line(3, "ICP1-202604", "Peak", "100", "0.17251", charge="20")
    lines = wrong + april_lines("ICP3-202604", 11) + april_lines("ICP8-202604", 21)
    bridge = publish_revenue_bridge(reconcile.reconcile_billing(*recon_inputs(spark, readings, lines)), scratch)
    steps = {r.step: (r.bill_count, r.amount) for r in bridge.collect()}
    total = D("30") * D("0.7572") + D("17.251")
    assert steps == {
        "EXPECTED": (2, 2 * total), "UNBILLED": (1, -total), "UNREAD": (1, total), "UNPRICED": (1, total),
        "CALCULATION_ERROR": (1, D("2.749")), "BILLED": (3, 3 * total + D("2.749")),
    }
    (check,) = spark.read.option("header", True).csv(f"{scratch}/checks/revenue_bridge").collect()
    assert check.test_status == "PASS"


def test_movement_splits_gains_losses_prices_and_usage(spark):
    readings = [
        fx.reading("ICP1", *MARCH, PEAK_ONLY), fx.reading("ICP1", *APRIL, (0, 200, 0, 0, 0)), fx.reading("ICP2", *MARCH, PEAK_ONLY), fx.reading("ICP3", *APRIL, PEAK_ONLY),
    ]
    usage, master, tariff, _ = recon_inputs(spark, readings, [])
    rows = {r.billing_month: r for r in revenue.revenue_movement(rating.expected_bills(usage, master, tariff), tariff).collect()}
    april = rows["2026-04"]
    march_bill = D("31") * D("0.6078") + D("15.611")
    assert set(rows) == {"2026-03", "2026-04"} and rows["2026-03"].new_connections == rows["2026-03"].revenue
    assert april.lost_connections == -round(march_bill, 2)
    assert april.new_connections == round(D("30") * D("0.7572") + D("17.251"), 2)
    assert april.price_effect == round(D("30") * (D("0.7572") - D("0.6078")) + 200 * (D("0.17251") - D("0.15611")), 2)
    assert abs(april.revenue - april.previous_revenue - april.new_connections - april.lost_connections - april.price_effect - april.usage_effect) <= D("0.03")


def test_late_corrections_count_only_for_published_bills(spark):
    late = dt.datetime(2026, 6, 5)  # the first instant that is late for April
    readings = [
        fx.reading("ICP1", *APRIL, PEAK_ONLY), fx.reading("ICP1", *APRIL, (0, 200, 0, 0, 0), received=late),
        fx.reading("ICP2", *APRIL, PEAK_ONLY), fx.reading("ICP2", *APRIL, PEAK_ONLY), fx.reading("ICP3", *APRIL, PEAK_ONLY, received=late),
    ]
    usage, master, tariff, _ = recon_inputs(spark, readings, [])
    (row,) = revenue.late_correction_impact(usage, master, tariff).collect()
    assert (row.published_bills, row.corrected_bills, row.revenue_change, row.absolute_change) == (2, 1, D("17.25"), D("17.25"))


def test_equal_prices_leave_nothing_to_prorate(spark):
    usage, master, tariff, _ = recon_inputs(spark, [fx.reading("ICP1", dt.date(2026, 3, 20), dt.date(2026, 4, 14), PEAK_ONLY)], [])
    (row,) = revenue.prorated_bills(rating.expected_bills(usage, master, tariff), tariff).collect()
    before = 12 * (D("26") * D("0.6078") + D("15.611")) / 26
    after = 14 * (D("26") * D("0.7572") + D("17.251")) / 26
    assert (row.days_before, row.days_after) == (12, 14)
    assert (row.charge_before, row.charge_after, row.prorated_charge) == (round(before, 2), round(after, 2), round(before + after, 2))
    same = fx.tariff(spark, [(*r[:11], D("0.1"), *r[12:]) for r in fx.tariff_rows()])
    (row,) = revenue.prorated_bills(rating.expected_bills(usage, master, same), same).collect()
    assert row.difference == 0


def test_frequencies_ignore_case_and_outer_white_space(spark):
    def term(retailer, text, start, end):
        return (retailer, text, start, end, "made up")

    terms = spark.createDataFrame(
        [
            term("RET001", " MONTHLY\t", dt.date(2024, 4, 1), None), term("RET001", "Mon thly", dt.date(2026, 4, 1), dt.date(2026, 4, 1)),
            term("RET001", "Mon thly", dt.date(2026, 3, 1), None), term("RET002", None, dt.date(2024, 4, 1), None), term("RET001", "weekly", dt.date(2026, 4, 2), None),
        ],
        RETAILER_BILLING_TERMS,
    )
    usage, master, tariff, _ = recon_inputs(spark, [fx.reading("ICP1", *APRIL, PEAK_ONLY)], [])
    found = revenue.unknown_frequencies(fx.retailers(spark, ["RET001"]), terms, rating.expected_bills(usage, master, tariff)).collect()
    assert {(r.retailer_id, r.billing_frequency, r.affected_bills, r.expected_revenue) for r in found} == {
        ("RET001", "Mon thly", 1, D("39.97")), ("RET002", None, 0, D(0)), ("RET001", "weekly", 0, D(0)),
    }


def test_quarantine_writes_both_sides_and_counts(spark, scratch):
    readings = [fx.reading("ICP1", *APRIL, PEAK_ONLY), fx.reading("ICP9", *APRIL, (0, -1, 0, 0, 0))]
    usage, master, tariff, _ = recon_inputs(spark, readings, [])
    judged = publish_quarantine(usage, master, tariff, scratch)
    assert judged.count() == 2
    assert [r.icp_id for r in spark.read.parquet(f"{scratch}/accepted_usage").collect()] == ["ICP1"]
    assert [r.reasons for r in spark.read.parquet(f"{scratch}/quarantined_usage").collect()] == [["NEGATIVE_KWH", "UNKNOWN_ICP"]]
    counts = spark.read.option("header", True).csv(f"{scratch}/checks/quarantine").collect()
    assert [(r.reason, r.readings) for r in counts] == [("NEGATIVE_KWH", "1"), ("UNKNOWN_ICP", "1")]
