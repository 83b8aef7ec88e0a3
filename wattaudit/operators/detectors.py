"""Root-cause detectors that users add to the five built-in ones.

A detector is a label, a remedy, a rule and a place in the order of precedence.
Rules are SQL predicates: on one billed line, or on the reconciled bill. Line
rules become further flags of the one aggregate per bill, so an added detector
costs no further scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattaudit.config import BAND_COLUMNS, BAND_KWH_COLUMNS, CAUSE_PRECEDENCE, COMPONENTS, DEFAULT_RULES, FIXED_CHARGE, NO_ISSUE, AuditRules
from wattaudit.operators.billed import billed_bills
from wattaudit.operators.rating import expected_bills
from wattaudit.operators.reconcile import reconcile_frames
from wattaudit.operators.tariffs import tariff_lookup


@dataclass(frozen=True)
class Detector:
    """One added root cause.

    ``line_rule`` sees the columns of a billed line and ``list_price``, the
    tariff's price for the version, category and component that the line names.
    ``bill_rule`` sees the reconciled bill, the reading's quantities (null
    without a reading) and ``billed_quantities``, a map from each billed
    component to its lowest (``low``) and highest (``high``) quantity. With both
    rules, either is enough. The detector ranks just above the cause that
    ``above`` names, or below all others; of several there, the first is highest.
    """

    label: str
    remedy: str | None
    line_rule: str | None = None
    bill_rule: str | None = None
    above: str | None = None


def _quantity_rule() -> str:
    """Some billed component's quantity isn't the reading's."""
    expected = {FIXED_CHARGE: "icp_days", **dict(BAND_COLUMNS)}
    tests = []
    for component, column in expected.items():
        for end in ("low", "high"):
            tests.append(f"coalesce(billed_quantities['{component}'].{end} <> coalesce({column}, 0), false)")
    return f"presence = 'both' AND ({' OR '.join(tests)})"


DEFAULT_DETECTORS: tuple[Detector, ...] = (
    Detector("WRONG_RATE", "Correct the rate and rebill", line_rule="NOT coalesce(system_delivery_price = list_price, false)"),
    Detector(
        "MISSING_COMPONENT",
        "Bill the missing component",
        bill_rule=" OR ".join(f"NOT map_contains_key(billed_quantities, '{component}')" for component in COMPONENTS),
    ),
    Detector("WRONG_QUANTITY", "Rebill with the current reading", bill_rule=_quantity_rule()),
)

_BUILT_IN_FLAGS = dict(zip(CAUSE_PRECEDENCE, ("duplicate_flag", "old_price_flag", "wrong_category_flag", "incorrect_days_flag", "calculation_error_flag")))


def precedence(detectors: tuple[Detector, ...]) -> list[str]:
    """All labels, the highest first."""
    order = list(reversed(CAUSE_PRECEDENCE))
    for detector in detectors:
        if detector.label in order or detector.label == NO_ISSUE:
            raise ValueError(f"the label {detector.label} is taken")
        if detector.above is None:
            order.append(detector.label)
        else:
            order.insert(order.index(detector.above), detector.label)
    return order


def with_list_prices(detail: DataFrame, price_schedule: DataFrame) -> DataFrame:
    """Billed lines with ``list_price``: the tariff's price for what each line says was applied, null if there is none."""
    applied = tariff_lookup(price_schedule).select(
        F.col("price_year").alias("applied_price_year"), F.col("price_category_code").alias("applied_price_category_code"), "tariff"
    )
    priced = detail.join(applied, ["applied_price_year", "applied_price_category_code"], "left")
    return priced.withColumn("list_price", F.expr("tariff[component_name].delivery_price")).drop("tariff")


def reconcile_with_detectors(
    consumption: DataFrame,
    icp_master: DataFrame,
    price_schedule: DataFrame,
    detail: DataFrame,
    detectors: tuple[Detector, ...] = DEFAULT_DETECTORS,
    rules: AuditRules = DEFAULT_RULES,
) -> tuple[DataFrame, AuditRules]:
    """The reconciliation diagnosed with the added detectors, and the rules with their remedies."""
    flags = {d.label: f"rule_{i}" for i, d in enumerate(detectors)}
    line_rules = {flags[d.label]: d.line_rule for d in detectors if d.line_rule}
    billed = billed_bills(with_list_prices(detail, price_schedule), rules, line_rules, with_quantities=True)
    expected = expected_bills(consumption, icp_master, price_schedule, rules).drop("tariff")
    carried = ("icp_days", *BAND_KWH_COLUMNS, "billed_quantities", *_BUILT_IN_FLAGS.values(), *line_rules)
    recon = reconcile_frames(expected, billed, rules, carried)
    holds = dict(_BUILT_IN_FLAGS)
    for d in detectors:
        holds[d.label] = " OR ".join(f"coalesce({rule}, false)" for rule in (flags[d.label] if d.line_rule else None, f"({d.bill_rule})" if d.bill_rule else None) if rule)
    cases = " ".join(f"WHEN {holds[label]} THEN '{label}'" for label in precedence(detectors))
    label = f"CASE WHEN presence = 'expected_only' THEN NULL {cases} ELSE '{NO_ISSUE}' END"
    remedies = {d.label: d.remedy for d in detectors if d.remedy is not None}
    return recon.withColumn("detected_issue_type", F.expr(label)), replace(rules, actions=rules.actions | remedies)
