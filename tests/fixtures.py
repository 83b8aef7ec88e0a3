"""Small hand-built billing tables for rule-level tests.

The tariff holds the published delivery prices of two versions, each split
into three made-up parts that add up exactly. Connections, readings and
billed lines are invented per test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wattaudit.sources.tables import ICP_MASTER, MONTHLY_CONSUMPTION, PRICE_SCHEDULE, RETAILER_MASTER, SYSTEM_BILLING_DETAIL

COMPONENT_CODES = (
    ("Fixed Daily Charge", "FXD", "$/con/day"),
    ("Weekend", "WKD", "$/kWh"),
    ("Peak", "P", "$/kWh"),
    ("Shoulder", "SH", "$/kWh"),
    ("Off Peak", "OP", "$/kWh"),
    ("Super Off Peak", "SOP", "$/kWh"),
)

# Delivery prices per version and category, components in the order above.
DELIVERY_PRICES = {
    (2025, "URES"): ("0.7500", "0.03913", "0.15611", "0.09101", "0.00721", "0"),
    (2025, "RES"): ("0.6078", "0.03913", "0.15611", "0.09101", "0.00721", "0"),
    (2025, "RSU"): ("1.1613", "0.03109", "0.12458", "0.07260", "0.00582", "0"),
    (2025, "RSC"): ("1.0191", "0.03109", "0.12458", "0.07260", "0.00582", "0"),
    (2026, "URES"): ("0.9000", "0.04500", "0.17251", "0.10011", "0.00829", "0"),
    (2026, "RES"): ("0.7572", "0.04500", "0.17251", "0.10011", "0.00829", "0"),
    (2026, "RSU"): ("1.2501", "0.03636", "0.14192", "0.07993", "0.00657", "0"),
    (2026, "RSC"): ("1.1243", "0.03636", "0.14192", "0.07993", "0.00657", "0"),
}
GROUPS = {
    "URES": ("Residential Low User", "Uncontrolled", "U"),
    "RES": ("Residential Low User", "Controlled", "C"),
    "RSU": ("Residential Standard User", "Uncontrolled", "U"),
    "RSC": ("Residential Standard User", "Controlled", "C"),
}
WINDOWS = {2025: (dt.date(2025, 4, 1), dt.date(2026, 3, 31)), 2026: (dt.date(2026, 4, 1), None)}


def tariff_rows(overrides: dict | None = None) -> list[tuple]:
    rows = []
    for (year, category), prices in DELIVERY_PRICES.items():
        group, control, letter = GROUPS[category]
        start, end = WINDOWS[year]
        for (name, suffix, unit), price in zip(COMPONENT_CODES, prices):
            delivery = Decimal(price)
            part = (delivery / 3).quantize(Decimal("0.00001"))
            parts = (part, part, delivery - 2 * part)
            row = [year, start, end, group, control, category, name, f"{category}{letter}{suffix}", *parts, delivery, unit, "made-up source"]
            rows.append(tuple(row))
    return rows


def tariff(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else tariff_rows(), PRICE_SCHEDULE)


def master(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (icp_id, retailer_id, category); other fields filled consistently."""
    full = []
    for r in rows:
        icp, retailer, category = r[:3]
        group, control, _ = GROUPS.get(category, ("Unknown", "Unknown", "X"))
        region = r[3] if len(r) > 3 else "North"
        full.append((icp, retailer, group, control, category, region, dt.date(2021, 1, 1), None, "Active", "Simulated"))
    return spark.createDataFrame(full, ICP_MASTER)


def retailers(spark: SparkSession, ids: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, f"Retailer {i}", "Monthly", True, "Simulated") for i in ids], RETAILER_MASTER)


def reading(icp: str, start: dt.date, end: dt.date, bands: tuple, received: dt.datetime | None = None, days: int | None = None, month: str | None = None) -> tuple:
    month = month or start.strftime("%Y-%m")
    q = [None if b is None else Decimal(str(b)).quantize(Decimal("0.001")) for b in bands]
    total = sum((b for b in q if b is not None), Decimal("0")).quantize(Decimal("0.001"))
    days = days if days is not None else (end - start).days + 1
    received = received or dt.datetime.combine(end, dt.time()) + dt.timedelta(days=3)
    return (f"{icp}-{month.replace('-', '')}", icp, month, start, end, days, *q, total, "Simulated", received)


def usage(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MONTHLY_CONSUMPTION)


def billed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SYSTEM_BILLING_DETAIL)
