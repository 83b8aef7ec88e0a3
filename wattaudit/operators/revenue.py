"""Walks between revenue figures: expected to billed, month to month, before and after corrections.

Every walk is exact: amounts stay unrounded until they are summed, so its steps
add up to the difference that they explain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattaudit.config import DEFAULT_RULES, AuditRules
from wattaudit.functions.expressions import cents, dec, exact, quotient, sum_present
from wattaudit.operators.dated_join import join_in_force
from wattaudit.operators.rating import RATED_USAGE_COLUMNS, expected_total_sql, with_prices
from wattaudit.operators.reporting import impact_prices, line_quantities, with_both_charges
from wattaudit.operators.usage import late_arrival

EXPECTED, BILLED = "EXPECTED", "BILLED"


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0))


def revenue_bridge(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per billing month: the steps from expected to billed revenue, with their bills and amounts.

    Every bill takes one step (never billed, billed without a reading,
    unpriced, immaterial, or its root cause) and counts towards the totals
    ``EXPECTED`` and ``BILLED`` where it has them.
    """
    expected, billed = F.col("expected_delivery_charge_unrounded"), F.col("system_billed_amount_unrounded")
    variance = _or_zero(billed) - _or_zero(expected)
    presence = F.col("presence")

    def entry(step: Column, amount: Column) -> Column:
        return F.struct(step.alias("step"), exact(amount).alias("amount"))

    step = (
        # An unbilled bill takes its total away on the way to billed revenue.
        F.when(presence == "expected_only", entry(F.lit("UNBILLED"), -_or_zero(expected)))
        .when(presence == "billed_only", entry(F.lit("UNREAD"), _or_zero(billed)))
        .when(expected.isNull(), entry(F.lit("UNPRICED"), _or_zero(billed)))
        .when(F.abs("billing_variance_unrounded") <= dec(rules.variance_tolerance), entry(F.lit("IMMATERIAL"), variance))
        .otherwise(entry(F.col("detected_issue_type"), variance))
    )
    entries = F.array_compact(
        F.array(step, F.when(expected.isNotNull(), entry(F.lit(EXPECTED), expected)), F.when(billed.isNotNull(), entry(F.lit(BILLED), billed)))
    )
    return recon.select("billing_month", F.inline(entries)).groupBy("billing_month", "step").agg(
        F.count(F.lit(1)).alias("bill_count"), exact(F.sum("amount")).alias("amount")
    )


def bridge_gaps(bridge: DataFrame) -> DataFrame:
    """Per billing month of a revenue bridge: by how much its steps miss billed revenue (0 when they add up)."""
    signed = F.when(F.col("step") == BILLED, -F.col("amount")).otherwise(F.col("amount"))
    return bridge.groupBy("billing_month").agg(F.sum(signed).alias("gap"))


def revenue_movement(bills: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per billing month: what moved expected revenue since the month before.

    ``bills`` are expected bills with their quantities. Connections with a bill
    in one of two neighbouring months are gained or lost; for the others, the
    tariff change is priced on the later bill and usage explains the rest.
    Bills are first summed per connection and month, so looking at a
    connection's neighbouring months takes a window over a few rows.
    """
    valid = bills.where(F.col("expected_delivery_charge_unrounded").isNotNull() & F.col("billing_month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"))
    parts = F.split("billing_month", "-")
    priced = with_both_charges(valid, price_schedule, rules).withColumn("month", parts[0].cast("int") * 12 + parts[1].cast("int") - 1)
    per_connection = priced.groupBy("icp_id", "month").agg(
        F.sum("expected_delivery_charge_unrounded").alias("total"),
        F.sum(F.when(F.col("price_year") == rules.new_version, F.col("impact"))).alias("impact"),
        F.max(F.col("price_year") == rules.old_version).alias("at_old_prices"),
    )
    in_order = Window.partitionBy("icp_id").orderBy("month")
    before = F.lag(F.struct("month", "at_old_prices")).over(in_order)
    linked = per_connection.withColumns({"before": before, "next_month": F.lead("month").over(in_order)})
    had_bill = F.coalesce(F.col("before.month") == F.col("month") - 1, F.lit(False))
    has_next = F.coalesce(F.col("next_month") == F.col("month") + 1, F.lit(False))
    nothing = F.lit(0).cast("decimal(38,8)")

    def entry(month: Column, **amounts: Column) -> Column:
        names = ("revenue", "previous", "gained", "lost", "price")
        return F.struct(month.alias("month"), *[_or_zero(amounts.get(n, nothing)).cast("decimal(38,8)").alias(n) for n in names], F.lit("revenue" in amounts).alias("own"))

    total = F.col("total")
    entries = F.array(
        entry(F.col("month"), revenue=total, gained=F.when(~had_bill, total), price=F.when(had_bill & F.col("before.at_old_prices"), F.col("impact"))),
        entry(F.col("month") + 1, previous=total, lost=F.when(~has_next, -total)),
    )
    months = linked.select(F.inline(entries)).groupBy("month").agg(*[F.sum(n).alias(n) for n in ("revenue", "previous", "gained", "lost", "price")], F.max("own").alias("own"))
    usage = F.col("revenue") - F.col("previous") - F.col("gained") - F.col("lost") - F.col("price")
    return months.where("own").select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("billing_month"),
        cents(F.col("previous")).alias("previous_revenue"),
        cents(F.col("revenue")).alias("revenue"),
        cents(F.col("gained")).alias("new_connections"),
        cents(F.col("lost")).alias("lost_connections"),
        cents(F.col("price")).alias("price_effect"),
        cents(usage).alias("usage_effect"),
    )


def late_correction_impact(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Per billing month: how corrected readings that arrived late changed published revenue.

    Published bills rest on the readings that were on time. The feed is read
    once: each bill keeps its latest reading on time and, if another came
    later, its latest of all; both are priced in one pass.
    """
    reading = F.struct(*[c for c in RATED_USAGE_COLUMNS if c != "consumption_id"], "received_at")
    on_time = ~late_arrival(F.col("received_at"), F.col("billing_period_end"), rules)
    latest = consumption.groupBy("consumption_id").agg(
        F.max_by(F.when(on_time, reading), F.when(on_time, F.col("received_at"))).alias("published"), F.max_by(reading, "received_at").alias("newest")
    )
    corrected = F.col("newest.received_at") > F.col("published.received_at")
    versions = F.array_compact(F.array(F.struct(F.lit(True).alias("first"), "published.*"), F.when(corrected, F.struct(F.lit(False).alias("first"), "newest.*"))))
    readings = latest.where("published is not null").select("consumption_id", F.inline(versions))
    priced = with_prices(readings, icp_master, price_schedule, rules).withColumn("total", _or_zero(F.expr(expected_total_sql())))
    bills = priced.groupBy("consumption_id").agg(
        F.max(F.when(F.col("first"), F.col("billing_month"))).alias("billing_month"),
        F.max(F.when(F.col("first"), F.col("total"))).alias("published"),
        F.max(F.when(~F.col("first"), F.col("total"))).alias("rerated"),
    )
    change = F.coalesce(F.col("rerated") - F.col("published"), F.lit(0))
    return bills.groupBy("billing_month").agg(
        F.count(F.lit(1)).alias("published_bills"),
        F.count("rerated").alias("corrected_bills"),
        cents(F.sum("published")).alias("published_revenue"),
        cents(F.sum(F.coalesce("rerated", "published"))).alias("rerated_revenue"),
        cents(F.sum(change)).alias("revenue_change"),
        cents(F.sum(F.abs(change))).alias("absolute_change"),
    )


def prorated_bills(bills: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills whose period crosses the tariff change, with each part of the period at its own prices.

    Quantities are split by days. A line without a quantity or without either
    price is left out. Each amount is a sum over days divided once, so nothing
    is rounded before the end.
    """
    change, start, end = F.lit(rules.change_date), F.col("billing_period_start"), F.col("billing_period_end")
    crossing = bills.where((start < change) & (end >= change)).withColumns(
        {"days_before": F.datediff(change, start), "days_after": F.datediff(end, change) + 1}
    )
    priced = crossing.join(impact_prices(price_schedule, rules), "price_category_code", "left")

    def whole_period(own: str, other: str) -> Column:
        """The bill at one version's prices, of lines that both versions price."""
        return sum_present([F.when(F.col(other)[name].isNotNull(), exact(qty * F.col(own)[name])) for name, qty in line_quantities()])

    before = whole_period("old_prices", "new_prices") * F.col("days_before")
    after = whole_period("new_prices", "old_prices") * F.col("days_after")
    days = F.col("days_before") + F.col("days_after")
    rated = F.col("expected_delivery_charge_unrounded")
    return priced.select(
        "consumption_id",
        "icp_id",
        "retailer_id",
        "price_category_code",
        "billing_month",
        "billing_period_start",
        "billing_period_end",
        "days_before",
        "days_after",
        quotient(before, days).alias("charge_before"),
        quotient(after, days).alias("charge_after"),
        quotient(before + after, days).alias("prorated_charge"),
        F.col("expected_delivery_charge").alias("start_date_charge"),
        quotient(before + after - rated * days, days).alias("difference"),
    )


def unknown_frequencies(
    retailer_master: DataFrame, terms: DataFrame, bills: DataFrame, known: tuple[str, ...] = ("monthly",)
) -> DataFrame:
    """Billing frequencies that are no known value, with the expected bills of the dates on which they are in force.

    Texts are compared without outer white space and without case. Bills are
    summed per retailer and period start first, so only days are matched with
    the terms, however large a retailer is.
    """

    def folded(text: Column) -> Column:
        return F.lower(F.upper(F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")))

    always = F.lit(None).cast("date")
    texts = retailer_master.select("retailer_id", "billing_frequency", always.alias("effective_from"), always.alias("effective_to")).union(
        terms.select("retailer_id", "billing_frequency", "effective_from", "effective_to")
    )
    is_known = reduce(lambda a, b: a | b, [folded(F.col("billing_frequency")) == folded(F.lit(value)) for value in known])
    unknown = texts.where(~F.coalesce(is_known, F.lit(False)))
    daily = bills.groupBy("retailer_id", "billing_period_start").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("expected_delivery_charge_unrounded").alias("total")
    )
    # A day counts once for a text, also where several of its terms hold it.
    affected = join_in_force(daily, unknown, ["retailer_id"], "billing_period_start").select(
        "retailer_id", "billing_frequency", "billing_period_start", "bills", "total"
    ).distinct()
    without_bills = unknown.select("retailer_id", "billing_frequency", F.lit(0).alias("bills"), F.lit(None).alias("total"))
    return affected.drop("billing_period_start").union(without_bills).groupBy("retailer_id", "billing_frequency").agg(
        F.sum("bills").cast("long").alias("affected_bills"), cents(_or_zero(F.sum("total"))).alias("expected_revenue")
    )
