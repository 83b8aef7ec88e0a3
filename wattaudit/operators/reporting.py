"""Reporting: KPI tables, review-queue slices and the price-only impact of a tariff change.

Every report is a grouped aggregate over the reconciliation, the exception
log or the priced readings. Grouping on a low-cardinality dimension such as
the retailer is cheap even when one retailer holds a large share of the bills,
because Spark combines partial sums on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.config import BAND_COLUMNS, DEFAULT_RULES, FIXED_CHARGE, PRICE_IMPACT_BASIS, AuditRules
from wattaudit.functions.expressions import (
    cents,
    dp5,
    exact,
    material,
    percent,
    sql_cents,
    sql_half_up,
    sql_material,
    sql_percent,
    sum_present,
)
from wattaudit.functions.sizing import TARIFF_ROW_BOUND, bounded_broadcast
from wattaudit.sources.tables import QTY

KPI_MEASURES: tuple[str, ...] = (
    "bill_count",
    "total_consumption_kwh",
    "expected_revenue",
    "system_billed_revenue",
    "net_billing_variance",
    "total_absolute_variance",
    "overbilled_amount",
    "underbilled_amount",
    "exception_count",
    "passed_bill_count",
    "billing_accuracy_rate_pct",
    "exception_rate_pct",
)


def kpi_sums(recon: DataFrame, dims: list[str], rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The exact sums and counts behind the performance measures, per combination of ``dims``.

    ``kwh_bills``, ``exp_bills`` and ``sys_bills`` count the bills that have each amount.
    """
    m = sql_material("billing_variance_unrounded", rules.variance_tolerance)
    return recon.groupBy(*dims).agg(
        F.expr("count(1)").alias("bill_count"),
        F.expr("sum(total_kwh)").alias("kwh"),
        F.expr("sum(expected_delivery_charge_unrounded)").alias("exp"),
        F.expr("sum(system_billed_amount_unrounded)").alias("sys"),
        F.expr(f"sum({m})").alias("net"),
        F.expr(f"sum(abs({m}))").alias("abs"),
        F.expr(f"sum(greatest({m}, 0))").alias("over"),
        F.expr(f"sum(greatest(-({m}), 0))").alias("under"),
        F.expr("count_if(validation_status = 'REVIEW')").alias("exception_count"),
        F.expr("count_if(validation_status = 'PASS')").alias("passed_bill_count"),
        F.expr("count(total_kwh)").alias("kwh_bills"),
        F.expr("count(expected_delivery_charge_unrounded)").alias("exp_bills"),
        F.expr("count(system_billed_amount_unrounded)").alias("sys_bills"),
    )


def kpi_measures(sums: DataFrame, dims: list[str]) -> DataFrame:
    """The twelve performance measures from the sums of :func:`kpi_sums`, rounded once."""
    return sums.selectExpr(
        *[f"`{d}`" for d in dims],
        "CAST(bill_count AS BIGINT) AS bill_count",
        f"{sql_half_up('kwh', 3)} AS total_consumption_kwh",
        f"{sql_cents('exp')} AS expected_revenue",
        f"{sql_cents('sys')} AS system_billed_revenue",
        f"{sql_cents('net')} AS net_billing_variance",
        f"{sql_cents('abs')} AS total_absolute_variance",
        f"{sql_cents('over')} AS overbilled_amount",
        f"{sql_cents('under')} AS underbilled_amount",
        "CAST(exception_count AS BIGINT) AS exception_count",
        "CAST(passed_bill_count AS BIGINT) AS passed_bill_count",
        f"{sql_percent('passed_bill_count', 'bill_count')} AS billing_accuracy_rate_pct",
        f"{sql_percent('exception_count', 'bill_count')} AS exception_rate_pct",
    )


def performance_kpis(recon: DataFrame, dims: list[str], rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The twelve performance measures per combination of ``dims`` (none: one row overall).

    Sums are exact and rounded only after aggregation; a null dimension value
    is a group of its own.
    """
    return kpi_measures(kpi_sums(recon, dims, rules), dims)


def monthly_kpis(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return performance_kpis(recon, ["billing_month", "price_year"], rules)


def retailer_kpis(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return performance_kpis(recon, ["retailer_id"], rules)


def category_kpis(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return performance_kpis(recon, ["price_category_code"], rules)


def region_month_kpis(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return performance_kpis(recon, ["region", "billing_month"], rules)


def headline_kpis(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return performance_kpis(recon, [], rules)


def retailer_issue_matrix(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills, reviews and material variance per retailer and root cause."""
    m = material(F.col("billing_variance_unrounded"), rules.variance_tolerance)
    return recon.groupBy("retailer_id", "detected_issue_type").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.count_if(F.col("validation_status") == "REVIEW").cast("bigint").alias("review_count"),
        cents(F.sum(m)).alias("net_material_variance"),
        cents(F.sum(F.abs(m))).alias("absolute_material_variance"),
    )


def icp_exception_summary(recon: DataFrame) -> DataFrame:
    """Connections with bills under review: months, variance, span and latest cause."""
    review = recon.where((F.col("validation_status") == "REVIEW") & F.col("icp_id").isNotNull())
    latest = F.max_by(
        F.struct("detected_issue_type", "retailer_id"), F.struct("billing_month", "consumption_id")
    )
    per_icp = review.groupBy("icp_id").agg(
        F.count(F.lit(1)).alias("review_bills"),
        F.count_distinct("billing_month").alias("review_months"),
        F.sum("absolute_variance").alias("total_absolute_variance"),
        F.min("billing_month").alias("first_month"),
        F.max("billing_month").alias("last_month"),
        latest.alias("latest"),
    )
    return per_icp.select(
        "icp_id",
        F.col("latest.retailer_id").alias("retailer_id"),
        F.col("review_bills").cast("bigint").alias("review_bills"),
        F.col("review_months").cast("bigint").alias("review_months"),
        cents(F.col("total_absolute_variance")).alias("total_absolute_variance"),
        "first_month",
        "last_month",
        F.col("latest.detected_issue_type").alias("last_issue_type"),
    )


def issue_type_summary(log: DataFrame) -> DataFrame:
    """Bills, net and absolute rounded variance per root cause, plus a TOTAL row."""
    agg = log.rollup("detected_issue_type").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum("billing_variance").alias("net"),
        F.sum(F.abs("billing_variance")).alias("abs"),
        F.grouping("detected_issue_type").alias("g"),
    )
    return agg.select(
        F.when(F.col("g") == 1, F.lit("TOTAL")).otherwise(F.col("detected_issue_type")).alias("detected_issue_type"),
        F.col("bill_count").cast("bigint").alias("bill_count"),
        cents(F.col("net")).alias("net_variance"),
        cents(F.col("abs")).alias("absolute_variance"),
    )


def exception_breakdown(log: DataFrame) -> DataFrame:
    """The review queue sliced by month, retailer, category, cause and priority."""
    over = F.col("variance_direction") == "Overbilled"
    under = F.col("variance_direction") == "Underbilled"
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    agg = log.groupBy("billing_month", "retailer_id", "price_category_code", "detected_issue_type", "priority").agg(
        F.count(F.lit(1)).alias("exception_count"),
        F.count_if(over).alias("overbilled_count"),
        F.sum(F.when(over, F.col("billing_variance"))).alias("over_amt"),
        F.count_if(under).alias("underbilled_count"),
        F.sum(F.when(under, -F.col("billing_variance"))).alias("under_amt"),
    )
    return agg.select(
        "billing_month",
        "retailer_id",
        "price_category_code",
        "detected_issue_type",
        "priority",
        F.col("exception_count").cast("bigint").alias("exception_count"),
        F.col("overbilled_count").cast("bigint").alias("overbilled_count"),
        F.coalesce(cents(F.col("over_amt")), zero).alias("overbilled_amount"),
        F.col("underbilled_count").cast("bigint").alias("underbilled_count"),
        F.coalesce(cents(F.col("under_amt")), zero).alias("underbilled_amount"),
        (F.col("exception_count") - F.col("overbilled_count") - F.col("underbilled_count")).cast("bigint").alias("other_count"),
    )


CUBE_DIMS: tuple[str, ...] = ("retailer_id", "billing_month", "price_category_code", "detected_issue_type")


def exception_cube(log: DataFrame) -> DataFrame:
    """Review-queue counts and variance for all 16 grouping sets of four dimensions.

    ``grouping_id`` has a bit per dimension (retailer_id highest) that is 1
    when the dimension is rolled up, which tells a rolled-up null from a real one.
    """
    agg = log.cube(*CUBE_DIMS).agg(
        F.grouping_id(*CUBE_DIMS).alias("grouping_id"),
        F.count(F.lit(1)).alias("exception_count"),
        F.sum(F.abs("billing_variance")).alias("abs"),
    )
    return agg.select(
        *CUBE_DIMS,
        F.col("grouping_id").cast("bigint").alias("grouping_id"),
        F.col("exception_count").cast("bigint").alias("exception_count"),
        cents(F.col("abs")).alias("total_absolute_variance"),
    )


# Price-only impact of the tariff change.


def impact_prices(price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per category: maps from component to its old and its new delivery price, dates ignored."""
    rows = price_schedule.where(F.col("price_year").isin(rules.old_version, rules.new_version))

    def prices(year: int) -> Column:
        # collect_set drops identical repeated rows in the same aggregate.
        entry = F.when(F.col("price_year") == year, F.struct("component_name", "delivery_price"))
        return F.map_from_entries(F.filter(F.collect_set(entry), lambda x: x.isNotNull()))

    wide = rows.groupBy("price_category_code").agg(prices(rules.old_version).alias("old_prices"), prices(rules.new_version).alias("new_prices"))
    return bounded_broadcast(wide, TARIFF_ROW_BOUND)


def line_quantities() -> list[tuple[str, Column]]:
    """(component, quantity) for the six lines of a bill that carries its reading's quantities."""
    return [(FIXED_CHARGE, F.col("icp_days").cast(QTY))] + [(n, F.col(c).cast(QTY)) for n, c in BAND_COLUMNS]


def impact_by_bill(bills: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills of the new version with their unrounded charge at old and new prices.

    See :func:`with_both_charges`.
    """
    return with_both_charges(bills.where(F.col("price_year") == rules.new_version), price_schedule, rules)


def with_both_charges(bills: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills with their unrounded charge at old and at new prices, and the difference.

    ``bills`` are expected bills carrying the reading's quantities
    (``icp_days`` and the band columns). Priced on the bill row, no explode.
    """
    priced = bills.join(impact_prices(price_schedule, rules), "price_category_code", "left")
    old = [exact(q * F.col("old_prices").getItem(n)) for n, q in line_quantities()]
    new = [exact(q * F.col("new_prices").getItem(n)) for n, q in line_quantities()]
    return priced.withColumns({"old_total": sum_present(old), "new_total": sum_present(new)}).withColumn(
        "impact", F.col("new_total") - F.col("old_total")
    )


def price_impact(impact: DataFrame) -> DataFrame:
    """Per post-change bill: charge at both versions, the difference and its percentage."""
    return impact.select(
        "consumption_id",
        "icp_id",
        "retailer_id",
        "price_category_code",
        "region",
        "billing_month",
        dp5(F.col("old_total")).alias("charge_at_2025_rates"),
        dp5(F.col("new_total")).alias("charge_at_2026_rates"),
        dp5(F.col("impact")).alias("price_change_impact"),
        percent(F.col("impact"), F.col("old_total")).alias("price_change_impact_pct"),
        F.lit(PRICE_IMPACT_BASIS).alias("analysis_basis"),
    )


def price_impact_totals(impact: DataFrame) -> DataFrame:
    """Price-only impact per billing month plus an overall row (billing_month null)."""
    agg = impact.rollup("billing_month").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum("old_total").alias("old"),
        F.sum("new_total").alias("new"),
        F.sum("impact").alias("impact"),
        F.grouping("billing_month").alias("g"),
    )
    return agg.select(
        F.when(F.col("g") == 0, F.col("billing_month")).alias("billing_month"),
        F.col("bill_count").cast("bigint").alias("bill_count"),
        cents(F.col("old")).alias("charge_at_2025_rates"),
        cents(F.col("new")).alias("charge_at_2026_rates"),
        cents(F.col("impact")).alias("price_change_impact"),
        percent(F.col("impact"), F.col("old")).alias("price_change_impact_pct"),
    )


def retailer_price_impact(impact: DataFrame) -> DataFrame:
    """Price-only impact per retailer and billing month."""
    agg = impact.groupBy("retailer_id", "billing_month").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum("old_total").alias("old"),
        F.sum("impact").alias("impact"),
    )
    return agg.select(
        "retailer_id",
        "billing_month",
        F.col("bill_count").cast("bigint").alias("bill_count"),
        cents(F.col("old")).alias("charge_at_2025_rates"),
        cents(F.col("impact")).alias("price_change_impact"),
        percent(F.col("impact"), F.col("old")).alias("price_change_impact_pct"),
    )


def component_price_impact(lines: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Price-only impact per category and component, quantities held fixed.

    ``lines`` are rated lines; only those of new-version bills whose category
    and component are priced in both versions take part.
    """
    post = lines.where(F.col("price_year") == rules.new_version)
    priced = post.join(impact_prices(price_schedule, rules), "price_category_code", "inner")
    p_old = F.col("old_prices")[F.col("component_name")]
    p_new = F.col("new_prices")[F.col("component_name")]
    both = priced.where(p_old.isNotNull() & p_new.isNotNull())
    agg = both.groupBy("price_category_code", "component_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(exact(F.col("quantity") * p_old)).alias("old"),
        F.sum(exact(F.col("quantity") * p_new)).alias("new"),
    )
    return agg.select(
        "price_category_code",
        "component_name",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("quantity").cast(T.DecimalType(22, 3)).alias("quantity"),
        cents(F.col("old")).alias("charge_at_2025_rates"),
        cents(F.col("new")).alias("charge_at_2026_rates"),
        cents(F.col("new") - F.col("old")).alias("price_change_impact"),
    )
