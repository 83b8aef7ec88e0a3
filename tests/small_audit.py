"""A made-up audit of six bills, small enough to work out by hand.

| Bill | Expected | Billed | What happened |
|---|---:|---:|---|
| ICP1-202507 | 22.7548 | 22.7548 | read twice, the correction adds 10 kWh; billed right |
| ICP1-202508 | | 18.8418 | billed without a reading, the fixed charge only |
| ICP1-202604 | 24.4411 | 26.1662 | the Peak line is billed twice; the reading was delivered twice |
| ICP2-202604 | 44.2510 | 38.1110 | billed at 2025 prices |
| ICP3-202507 | 18.8418 | | never billed |
| ICP3-202604 | 31.3415 | 32.8559 | two days too many, and the Weekend line in the wrong category |
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from tests import fixtures as fx

JULY = dt.date(2025, 7, 1), dt.date(2025, 7, 31)
AUGUST = dt.date(2025, 8, 1), dt.date(2025, 8, 31)
APRIL = dt.date(2026, 4, 1), dt.date(2026, 4, 30)


def _lines(first_id: int, icp: str, retailer: str, category: str, period: tuple, days: int, charges: list[tuple]) -> list[tuple]:
    """Billed lines from (component, quantity, applied year, applied category)."""
    month, year = period[0].strftime("%Y-%m"), 2025 if period[0] < dt.date(2026, 4, 1) else 2026
    rows = []
    for i, (component, quantity, applied_year, applied_category) in enumerate(charges):
        names = [name for name, *_ in fx.COMPONENT_CODES]
        price = Decimal(fx.DELIVERY_PRICES[applied_year, applied_category][names.index(component)])
        quantity = Decimal(quantity)
        rows.append((
            first_id + i, f"{icp}-{month.replace('-', '')}", icp, retailer, month, *period, days, component, category, year,
            applied_category, applied_year, "code", quantity, price, quantity * price, dt.datetime.combine(period[1], dt.time()) + dt.timedelta(days=9),
        ))
    return rows


def _bill(days: int, bands: tuple, year: int, category: str) -> list[tuple]:
    return [(name, quantity, year, category) for (name, *_), quantity in zip(fx.COMPONENT_CODES, (days, *bands))]


def write_tables(spark: SparkSession, folder: str) -> str:
    """Writes the tables as Parquet and returns their folder."""
    repeated = fx.reading("ICP1", *APRIL, (0, 10, 0, 0, 0))
    wrong = _bill(32, (0, 50, 0, 0, 0), 2026, "RES")
    wrong[1] = ("Weekend", 0, 2026, "RSC")
    lines = [
        *_lines(10, "ICP1", "RET1", "RES", JULY, 31, _bill(31, (100, 0, 0, 0, 0), 2025, "RES")),
        *_lines(20, "ICP1", "RET1", "RES", AUGUST, 31, _bill(31, (), 2025, "RES")),
        *_lines(30, "ICP1", "RET1", "RES", APRIL, 30, [*_bill(30, (0, 10, 0, 0, 0), 2026, "RES"), ("Peak", 10, 2026, "RES")]),
        *_lines(40, "ICP2", "RET1", "URES", APRIL, 30, _bill(30, (0, 100, 0, 0, 0), 2025, "URES")),
        *_lines(50, "ICP3", "RET2", "RES", APRIL, 30, wrong),
    ]
    tables = {
        "price_schedule": fx.tariff(spark),
        "retailer_master": fx.retailers(spark, ["RET1", "RET2"]),
        "icp_master": fx.master(spark, [("ICP1", "RET1", "RES", "North"), ("ICP2", "RET1", "URES", "North"), ("ICP3", "RET2", "RES", "South")]),
        "monthly_consumption": fx.usage(spark, [
            fx.reading("ICP1", *JULY, (90, 0, 0, 0, 0), received=dt.datetime(2025, 8, 2)), fx.reading("ICP1", *JULY, (100, 0, 0, 0, 0), received=dt.datetime(2025, 10, 2)),
            repeated, repeated, fx.reading("ICP2", *APRIL, (0, 100, 0, 0, 0)), fx.reading("ICP3", *JULY, (0, 0, 0, 0, 0)), fx.reading("ICP3", *APRIL, (0, 50, 0, 0, 0)),
        ]),
        "system_billing_detail": fx.billed(spark, [*lines, lines[0]]),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
