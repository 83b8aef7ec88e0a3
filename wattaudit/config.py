"""Business rules of the audit, gathered in one immutable object.

Every constant a job relies on (cutover dates, tolerances, priority bands,
remedies) lives here, so a caller can run the same jobs under other rules by
passing a modified copy (``dataclasses.replace(DEFAULT_RULES, ...)``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# The fixed daily charge and the five time-of-use bands of a delivery bill,
# in bill order, each with the usage column that carries its quantity.
FIXED_CHARGE = "Fixed Daily Charge"
BAND_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Weekend", "weekend_kwh"),
    ("Peak", "peak_kwh"),
    ("Shoulder", "shoulder_kwh"),
    ("Off Peak", "off_peak_kwh"),
    ("Super Off Peak", "super_off_peak_kwh"),
)
COMPONENTS: tuple[str, ...] = (FIXED_CHARGE,) + tuple(name for name, _ in BAND_COLUMNS)
BAND_KWH_COLUMNS: tuple[str, ...] = tuple(column for _, column in BAND_COLUMNS)

# Price categories of the residential delivery tariff.
CATEGORIES: tuple[str, ...] = ("URES", "RES", "RSU", "RSC")

# Root causes, from the lowest to the highest precedence: a later rule
# overrides an earlier one when several apply to the same bill.
DUPLICATE_CONSUMPTION = "DUPLICATE_CONSUMPTION"
OLD_PRICE_APPLIED = "OLD_PRICE_APPLIED"
WRONG_PRICE_CATEGORY = "WRONG_PRICE_CATEGORY"
INCORRECT_ICP_DAYS = "INCORRECT_ICP_DAYS"
CALCULATION_ERROR = "CALCULATION_ERROR"
NO_ISSUE = "NO_ISSUE"
CAUSE_PRECEDENCE: tuple[str, ...] = (
    DUPLICATE_CONSUMPTION,
    OLD_PRICE_APPLIED,
    WRONG_PRICE_CATEGORY,
    INCORRECT_ICP_DAYS,
    CALCULATION_ERROR,
)

# Remedy for each root cause, as shown in the exception log.
RECOMMENDED_ACTIONS: dict[str, str] = {
    OLD_PRICE_APPLIED: "Correct price version and rebill affected record",
    WRONG_PRICE_CATEGORY: "Confirm ICP category, correct master data and rebill",
    INCORRECT_ICP_DAYS: "Correct billable day count and recalculate fixed charge",
    DUPLICATE_CONSUMPTION: "Remove duplicate component and rerun billing validation",
    CALCULATION_ERROR: "Investigate calculation routine and recalculate charge",
}

# Order in which the control test draws its targets, one defect type after another.
DEFECT_DRAW_ORDER: tuple[str, ...] = (
    OLD_PRICE_APPLIED,
    WRONG_PRICE_CATEGORY,
    INCORRECT_ICP_DAYS,
    DUPLICATE_CONSUMPTION,
    CALCULATION_ERROR,
)

# Category swaps used to simulate a connection priced under the wrong category.
CATEGORY_SWAPS: dict[str, str] = {"URES": "RSU", "RSU": "URES", "RES": "RSC", "RSC": "RES"}

ISSUE_STATUS_OPEN = "Open - Review Required"
PRICE_IMPACT_BASIS = "Same quantities and categories; price schedule changed only"


@dataclass(frozen=True)
class TariffVersion:
    """A tariff version and the window it is published for (end inclusive, None = open)."""

    year: int
    effective_from: dt.date
    effective_to: dt.date | None


@dataclass(frozen=True)
class AuditRules:
    """Parameters of rating, reconciliation, triage and reporting."""

    # Versions in force, oldest first. A period is priced by the version whose
    # start is the latest one on or before the period start; periods before
    # the second version's start take the first version.
    versions: tuple[TariffVersion, ...] = (
        TariffVersion(2025, dt.date(2025, 4, 1), dt.date(2026, 3, 31)),
        TariffVersion(2026, dt.date(2026, 4, 1), None),
    )
    # Price version of the "before" and "after" side of the price-impact analysis.
    old_version: int = 2025
    new_version: int = 2026
    # A bill passes when |billed - expected| <= this, compared in exact decimals.
    variance_tolerance: Decimal = Decimal("0.01")
    # A stored line charge is wrong when it is more than this from quantity x price.
    calculation_tolerance: Decimal = Decimal("0.00001")
    # Priority from the rounded absolute variance: <= low_limit Low, <= medium_limit Medium.
    low_limit: Decimal = Decimal("5")
    medium_limit: Decimal = Decimal("20")
    # Rates announced to customers, which the tariff must hold: (version, component code, delivery price).
    published_rates: tuple[tuple[int, str, Decimal], ...] = ()
    # Tariff invariants.
    tariff_rows: int = 48
    price_part_tolerance: Decimal = Decimal("0.000101")
    fixed_unit: str = "$/con/day"
    energy_unit: str = "$/kWh"
    # Usage arriving at or after billing_period_end + (late_after_days + 1) days is late.
    late_after_days: int = 35
    # Billing months a live connection is expected to have a reading for.
    first_billing_month: str = "2025-06"
    last_billing_month: str = "2026-05"
    # Dates whose tariff version is always probed, with the version they must select.
    boundary_probes: tuple[tuple[dt.date, int], ...] = (
        (dt.date(2026, 2, 1), 2025),
        (dt.date(2026, 3, 31), 2025),
        (dt.date(2026, 4, 1), 2026),
        (dt.date(2026, 5, 1), 2026),
    )
    # Control test.
    defects_per_type: int = 10
    days_defect: int = 2
    amount_defect: Decimal = Decimal("5.25")
    actions: dict[str, str] = field(default_factory=lambda: dict(RECOMMENDED_ACTIONS))

    @property
    def cutovers(self) -> tuple[tuple[dt.date, int], ...]:
        """Start date and year of every version after the first."""
        return tuple((v.effective_from, v.year) for v in self.versions[1:])

    @property
    def base_version(self) -> int:
        return self.versions[0].year

    @property
    def change_date(self) -> dt.date:
        """Start of the newest version: periods crossing it are not fully covered."""
        return self.versions[-1].effective_from


DEFAULT_RULES = AuditRules()
