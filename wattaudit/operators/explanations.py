"""What would explain a bill that no detector explains: the fewest corrections that give the billed total.

Each of the six expected lines may be missing, be billed with the quantity on
the bill, be priced at another price of its component, or be billed twice. The
search meets in the middle: corrections of the first three and of the last three
lines are listed by number, and their amounts matched against the variance.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattaudit.config import BAND_COLUMNS, BAND_KWH_COLUMNS, COMPONENTS, DEFAULT_RULES, FIXED_CHARGE, NO_ISSUE, AuditRules
from wattaudit.operators.billed import billed_bills
from wattaudit.operators.rating import expected_bills
from wattaudit.operators.reconcile import reconcile_frames

MISSING, QUANTITY, RATE, REPEATED = "MISSING", "QUANTITY", "RATE", "REPEATED"
Change = tuple[Decimal, str]


def line_changes(component: str, quantity: Decimal, price: Decimal, billed_quantities: list[Decimal], prices: list[Decimal]) -> list[Change]:
    """Every correction of one line that changes its charge: by how much, and its name."""
    charge = quantity * price
    charges = [(Decimal(0), MISSING), (2 * charge, REPEATED)]
    charges += [(billed * price, QUANTITY) for billed in billed_quantities] + [(quantity * other, RATE) for other in prices]
    return sorted({(corrected - charge, f"{kind}:{component}") for corrected, kind in charges if corrected != charge})


def _combined(lines: list[list[Change]]) -> list[list[tuple[Decimal, tuple[str, ...]]]]:
    """Sums of at most one change per line, sorted, by the number of changes."""
    sums: list[list] = [[(Decimal(0), ())], *([] for _ in lines)]
    for changes in lines:
        for size in range(len(lines) - 1, -1, -1):
            sums[size + 1] += [(total + amount, (*names, name)) for total, names in sums[size] for amount, name in changes]
    return [sorted(found) for found in sums]


def fewest_changes(lines: list[list[Change]], wanted: Decimal, tolerance: Decimal) -> list[str] | None:
    """The smallest set of changes, one per line at most, that adds up to ``wanted``; of several, the first in order of its sorted names."""
    half = len(lines) // 2
    left, right = _combined(lines[:half]), _combined(lines[half:])
    for size in range(len(lines) + 1):
        found = []
        for k in range(max(0, size - len(right) + 1), min(size, half) + 1):
            others = right[size - k]
            for amount, names in left[k]:
                rest = wanted - amount
                at = bisect_left(others, (rest - tolerance,))
                while at < len(others) and others[at][0] <= rest + tolerance:
                    found.append(sorted((*names, *others[at][1])))
                    at += 1
        if found:
            return min(found)
    return None


def variance_explanation(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, detail: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Bills under review without a root cause, each with the fewest corrections that give its billed total; null when none do.

    Such a bill has one line per component at most, or it would count as a
    duplicate, so its quantities come from the same aggregate as its total.
    """
    quantities = {FIXED_CHARGE: "icp_days", **dict(BAND_COLUMNS)}
    expected = expected_bills(consumption, icp_master, price_schedule, rules)
    billed = billed_bills(detail, rules, with_quantities=True)
    recon = reconcile_frames(expected, billed, rules, ("icp_days", *BAND_KWH_COLUMNS, "tariff", "billed_quantities"))
    open_bills = recon.where((F.col("validation_status") == "REVIEW") & (F.col("detected_issue_type") == NO_ISSUE) & F.col("billing_variance_unrounded").isNotNull())
    lines = F.array(
        *[
            F.struct(
                F.coalesce(F.col(column), F.lit(0)).cast("decimal(12,3)").alias("quantity"),
                F.coalesce(F.expr(f"tariff['{component}'].delivery_price"), F.lit(0)).cast("decimal(9,5)").alias("price"),
                F.expr(f"billed_quantities['{component}'].low").alias("billed"),
            )
            for component, column in quantities.items()
        ]
    )
    # The tariff is a small table: its different prices go to every task.
    prices: dict[str, list[Decimal]] = {}
    for row in price_schedule.select("component_name", "delivery_price").where("delivery_price is not null").distinct().collect():
        prices.setdefault(row.component_name, []).append(row.delivery_price)
    tolerance = rules.calculation_tolerance

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for variance, bill in zip(frame["billing_variance_unrounded"], frame["lines"]):
                changes = [
                    line_changes(name, line["quantity"], line["price"], [] if line["billed"] is None else [line["billed"]], prices.get(name, []))
                    for name, line in zip(COMPONENTS, bill)
                ]
                found.append(fewest_changes(changes, variance, tolerance))
            yield frame[["consumption_id", "billing_variance_unrounded"]].assign(corrections=found)

    explained = open_bills.select("consumption_id", "billing_variance_unrounded", lines.alias("lines")).mapInPandas(
        explain, "consumption_id string, billing_variance_unrounded decimal(23,8), corrections array<string>"
    )
    return explained.select(
        "consumption_id", "billing_variance_unrounded", F.when(F.col("corrections").isNotNull(), F.size("corrections")).alias("correction_count"), "corrections"
    )
