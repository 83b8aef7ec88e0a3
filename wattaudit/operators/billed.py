"""The billing system's side: deduplicated lines, bill totals and the five detectors.

A billing extract may deliver a line twice (same ``system_line_id``, same
values); such copies are collapsed first, by a distinct over the line id and
the columns a job needs or by a per-line aggregate. Each detector is a line-level predicate; totals,
the five flags and the root cause of every bill come out of one chain of
aggregates (line, bill-component, bill).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.config import (
    CALCULATION_ERROR,
    COMPONENTS,
    DEFAULT_RULES,
    DUPLICATE_CONSUMPTION,
    FIXED_CHARGE,
    INCORRECT_ICP_DAYS,
    NO_ISSUE,
    OLD_PRICE_APPLIED,
    WRONG_PRICE_CATEGORY,
    AuditRules,
)
from wattaudit.functions.expressions import cents, dec, differs, exact
from wattaudit.functions.sizing import spread

BILL_KEYS: tuple[str, ...] = (
    "consumption_id",
    "icp_id",
    "retailer_id",
    "billing_month",
    "billing_period_start",
    "billing_period_end",
    "icp_days",
)


def lines_by_bill(detail: DataFrame, columns: list[str], bill: tuple[str, ...] = ("consumption_id",)) -> DataFrame:
    """:func:`distinct_lines` with the lines of a bill in one partition, so that grouping them by bill moves nothing again.

    Almost every line comes once, so removing copies before the move would fill
    memory with the keys of whole files and send hardly less.
    """
    keep = list(dict.fromkeys(["system_line_id", "consumption_id", *columns]))
    return spread(detail.select(*keep), *bill).distinct()


def distinct_lines(detail: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Billed lines with redelivered copies removed, keeping ``columns`` (default: all).

    Copies share every column and a line id never names two different lines,
    so a distinct over the line id and the columns a job needs is the same as
    a distinct over whole rows, with far narrower keys to hash and shuffle.
    """
    if columns is None:
        return detail.distinct()
    keep = list(dict.fromkeys(["system_line_id", *columns]))
    return detail.select(*keep).distinct()


# Line-level rules. Each returns a boolean column over one billed line.


def old_price_line() -> Column:
    """Priced under a version other than the one the system expected (null-safe)."""
    return differs(F.col("applied_price_year"), F.col("expected_price_year"))


def wrong_category_line() -> Column:
    """Priced under a category other than the expected one (exact text, null-safe)."""
    return differs(F.col("applied_price_category_code"), F.col("expected_price_category_code"))


def incorrect_days_line() -> Column:
    """A fixed-charge line whose quantity is not the bill's day count."""
    return (F.col("component_name") == F.lit(FIXED_CHARGE)) & differs(
        F.col("system_quantity"), F.col("icp_days").cast(T.DecimalType(13, 3))
    )


def calculation_gap() -> Column:
    """Stored charge minus quantity x price, exact; null when an operand is null."""
    recomputed = F.col("system_quantity") * F.col("system_delivery_price")
    return (F.col("system_charge_unrounded") - recomputed).cast(T.DecimalType(23, 8))


def calculation_error_line(rules: AuditRules = DEFAULT_RULES) -> Column:
    """Stored charge more than the calculation tolerance from quantity x price."""
    return F.coalesce(F.abs(calculation_gap()) > dec(rules.calculation_tolerance, 23, 8), F.lit(False))


def billed_totals(detail: DataFrame) -> DataFrame:
    """Per bill key: billed amount unrounded and in cents, and the number of lines."""
    total = F.sum("system_charge_unrounded")
    return lines_by_bill(detail, [*BILL_KEYS, "system_charge_unrounded"], BILL_KEYS).groupBy(*BILL_KEYS).agg(
        exact(total).alias("system_billed_amount_unrounded"),
        F.count(F.lit(1)).alias("system_line_count"),
        cents(total).alias("system_billed_amount"),
    )


def detect_duplicate_lines(detail: DataFrame) -> DataFrame:
    """Bills on which some component was charged on two or more distinct lines."""
    per_component = lines_by_bill(detail, ["component_name"]).groupBy(
        "consumption_id", "component_name"
    ).agg(F.count(F.lit(1)).alias("lines"))
    repeated = per_component.where(F.col("lines") > 1)
    return repeated.groupBy("consumption_id").agg(
        F.sum("lines").cast("bigint").alias("flagged_lines"),
        F.array_sort(F.collect_list("component_name")).alias("repeated_components"),
    )


def detect_old_price(detail: DataFrame) -> DataFrame:
    """Bills with a line priced under a version other than the expected one."""
    flagged = distinct_lines(detail, ["consumption_id", "applied_price_year", "expected_price_year"]).where(old_price_line())
    return flagged.groupBy("consumption_id").agg(
        F.count(F.lit(1)).alias("flagged_lines"),
        F.array_sort(F.collect_set("applied_price_year")).alias("applied_years"),
    )


def detect_wrong_category(detail: DataFrame) -> DataFrame:
    """Bills with a line priced under a category other than the expected one."""
    flagged = distinct_lines(
        detail, ["consumption_id", "applied_price_category_code", "expected_price_category_code"]
    ).where(wrong_category_line())
    return flagged.groupBy("consumption_id").agg(
        F.count(F.lit(1)).alias("flagged_lines"),
        F.array_sort(F.collect_set("applied_price_category_code")).alias("applied_categories"),
    )


def detect_incorrect_days(detail: DataFrame) -> DataFrame:
    """Bills whose fixed daily charge was billed for the wrong number of days."""
    flagged = distinct_lines(detail, ["consumption_id", "component_name", "system_quantity", "icp_days"]).where(
        incorrect_days_line()
    )
    difference = (F.col("system_quantity") - F.col("icp_days")).cast(T.DecimalType(13, 3))
    return flagged.groupBy("consumption_id").agg(
        F.count(F.lit(1)).alias("flagged_lines"),
        F.min_by(F.struct(difference.alias("d")), F.col("system_line_id")).getField("d").alias("day_difference"),
    )


def detect_calculation_error(detail: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills with a stored charge that is not quantity x price within the tolerance."""
    gap = calculation_gap()
    cols = ["consumption_id", "system_charge_unrounded", "system_quantity", "system_delivery_price"]
    flagged = distinct_lines(detail, cols).where(calculation_error_line(rules)).withColumn("gap", gap)
    return flagged.groupBy("consumption_id").agg(
        F.count(F.lit(1)).alias("flagged_lines"),
        F.max(F.abs("gap")).cast(T.DecimalType(23, 8)).alias("max_gap"),
        F.sum("gap").cast(T.DecimalType(23, 8)).alias("net_gap"),
    )


def line_flags_sql(rules: AuditRules = DEFAULT_RULES) -> dict[str, str]:
    """The four line-level rules as SQL predicates (the duplicate rule needs the bill)."""
    recomputed = "system_quantity * system_delivery_price"
    gap = f"CAST(system_charge_unrounded - {recomputed} AS DECIMAL(23,8))"
    return {
        "old_price": "NOT (applied_price_year <=> expected_price_year)",
        "wrong_category": "NOT (applied_price_category_code <=> expected_price_category_code)",
        "incorrect_days": f"component_name = '{FIXED_CHARGE}' AND NOT (system_quantity <=> CAST(icp_days AS DECIMAL(13,3)))",
        "calculation_error": f"coalesce(abs({gap}) > CAST('{rules.calculation_tolerance}' AS DECIMAL(23,8)), false)",
    }


def billed_bills(
    detail: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
    line_rules: dict[str, str] | None = None,
    with_quantities: bool = False,
    spread_out: bool = False,
) -> DataFrame:
    """One row per billed ``consumption_id``: totals, identity from the first line, five flags, label.

    Three grouped aggregates: per line (which collapses redelivered copies;
    the line's own attributes ride along as grouping keys and the flags as
    integer maxima, so Spark can hash-aggregate), per (bill, component) — where
    a repeated component shows — and per bill. Lines are brought together by
    bill once, before the first, which serves all three and the
    reconciliation's join: hardly a line repeats, so collapsing copies before
    the move would send hardly less.

    ``line_rules`` adds flags that hold when their SQL predicate holds for a
    line. ``with_quantities`` adds the map ``billed_quantities`` from each
    billed component to its lowest and highest quantity. Both ride along in the
    same aggregates. ``spread_out`` keeps lines in all shuffle partitions, for
    callers that need only the flags: these are grouped in memory throughout.
    """
    added = line_rules or {}
    flags = line_flags_sql(rules) | added
    quantity = [F.expr("min(system_quantity)").alias("low"), F.expr("max(system_quantity)").alias("high")] if with_quantities else []
    line_keys = ["consumption_id", "component_name", "system_line_id", "icp_id", "retailer_id", "billing_month", "billing_period_start"]
    lines = detail.select(
        *line_keys, "system_charge_unrounded", "system_quantity", *[F.expr(f"CAST(({rule}) AS INT)").alias(name) for name, rule in flags.items()]
    )
    per_line = (spread(lines, "system_line_id") if spread_out else lines.repartition("consumption_id")).groupBy(*line_keys).agg(
        F.expr("max(system_charge_unrounded)").alias("charge"),
        *[F.expr(f"max({name})").alias(name) for name in flags],
        *quantity,
    )
    if spread_out:
        per_line = spread(per_line, "consumption_id")
    per_component = per_line.groupBy("consumption_id", "component_name").agg(
        F.expr("count(1)").alias("lines"),
        F.expr("sum(charge)").alias("charge"),
        F.expr("count(charge)").alias("charged_lines"),
        F.expr(
            "min_by(named_struct('system_line_id', system_line_id, 'icp_id', icp_id, 'retailer_id', retailer_id, "
            "'billing_month', billing_month, 'billing_period_start', billing_period_start), system_line_id)"
        ).alias("first_line"),
        *[F.expr(f"max({name})").alias(name) for name in flags],
        *([F.expr("min(low)").alias("low"), F.expr("max(high)").alias("high")] if with_quantities else []),
    )
    per_bill = per_component.groupBy("consumption_id").agg(
        F.expr("sum(charge)").alias("charge"),
        F.expr("sum(charged_lines)").alias("charged_lines"),
        F.expr("sum(lines)").alias("system_line_count"),
        F.expr("min_by(first_line, first_line.system_line_id)").alias("first_line"),
        F.expr("max(CAST(lines > 1 AS INT)) = 1").alias("duplicate_flag"),
        F.expr("max(old_price) = 1").alias("old_price_flag"),
        F.expr("max(wrong_category) = 1").alias("wrong_category_flag"),
        F.expr("max(incorrect_days) = 1").alias("incorrect_days_flag"),
        F.expr("max(calculation_error) = 1").alias("calculation_error_flag"),
        *[F.expr(f"max({name}) = 1").alias(name) for name in added],
        # One entry for each component name of the bill.
        *([F.expr("map_from_entries(collect_list(struct(component_name, struct(low, high))))").alias("billed_quantities")] if with_quantities else []),
    )
    label = (
        f"CASE WHEN calculation_error_flag THEN '{CALCULATION_ERROR}' "
        f"WHEN incorrect_days_flag THEN '{INCORRECT_ICP_DAYS}' "
        f"WHEN wrong_category_flag THEN '{WRONG_PRICE_CATEGORY}' "
        f"WHEN old_price_flag THEN '{OLD_PRICE_APPLIED}' "
        f"WHEN duplicate_flag THEN '{DUPLICATE_CONSUMPTION}' "
        f"ELSE '{NO_ISSUE}' END"
    )
    total = "CASE WHEN charged_lines > 0 THEN charge END"
    return per_bill.selectExpr(
        "consumption_id",
        "first_line.icp_id AS b_icp_id",
        "first_line.retailer_id AS b_retailer_id",
        "first_line.billing_month AS b_billing_month",
        "first_line.billing_period_start AS b_billing_period_start",
        f"CAST({total} AS DECIMAL(22,8)) AS system_billed_amount_unrounded",
        f"CAST(round({total}, 2) AS DECIMAL(18,2)) AS system_billed_amount",
        "CAST(system_line_count AS BIGINT) AS system_line_count",
        "duplicate_flag",
        "old_price_flag",
        "wrong_category_flag",
        "incorrect_days_flag",
        "calculation_error_flag",
        f"{label} AS detected_issue_type",
        *added,
        *(["billed_quantities"] if with_quantities else []),
    )


def classify_root_cause(detail: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Every billed bill with its five detector flags and one root-cause label."""
    return billed_bills(detail, rules, spread_out=True).select(
        "consumption_id",
        "duplicate_flag",
        "old_price_flag",
        "wrong_category_flag",
        "incorrect_days_flag",
        "calculation_error_flag",
        "detected_issue_type",
    )


def billed_line_completeness(detail: DataFrame) -> DataFrame:
    """Bills whose lines are not the six tariff components once each."""
    expected = F.array(*[F.lit(c) for c in COMPONENTS])
    per_component = lines_by_bill(detail, ["component_name"]).groupBy(
        "consumption_id", "component_name"
    ).agg(F.count(F.lit(1)).alias("lines"))
    known = F.col("component_name").isin(*COMPONENTS)
    per_bill = per_component.groupBy("consumption_id").agg(
        F.sum("lines").alias("line_count"),
        F.collect_list(F.when(known, F.col("component_name"))).alias("present"),
        F.collect_list(F.when(F.col("lines") > 1, F.col("component_name"))).alias("repeated"),
        F.collect_list(F.when(~F.coalesce(known, F.lit(False)), F.coalesce(F.col("component_name"), F.lit("null")))).alias(
            "unexpected"
        ),
    )
    missing = F.array_sort(F.array_except(expected, F.col("present")))
    out = per_bill.select(
        "consumption_id",
        F.col("line_count").cast("bigint").alias("line_count"),
        missing.alias("missing_components"),
        F.array_sort(F.filter("repeated", lambda x: x.isNotNull())).alias("repeated_components"),
        F.array_sort(F.col("unexpected")).alias("unexpected_components"),
    )
    return out.where(
        (F.size("missing_components") > 0) | (F.size("repeated_components") > 0) | (F.size("unexpected_components") > 0)
    )
