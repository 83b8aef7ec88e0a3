"""Readings against the connection's own history: odd levels, and estimates for missing ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.config import BAND_KWH_COLUMNS, DEFAULT_RULES, AuditRules
from wattaudit.functions.expressions import consumption_key, inclusive_days, quotient
from wattaudit.operators.coverage import expected_months
from wattaudit.operators.master import resolved_master
from wattaudit.operators.rating import RATED_USAGE_COLUMNS, expected_bills_from_priced, rate_usage, with_prices
from wattaudit.operators.usage import current_readings

MONTHS_CLOSE_ON_DAY = 8


def usage_anomalies(bills: DataFrame, factor: int = 5) -> DataFrame:
    """Readings whose daily usage is over ``factor`` times, or under a ``factor``-th of, the median of the connection's others.

    ``bills`` are expected bills with ``total_kwh``. A connection's readings, one
    per billing period, are sorted together once; the median of all but one of
    them follows from its place. Limits are compared as exact fractions, so a
    reading exactly at one is normal.
    """
    days = inclusive_days(F.col("billing_period_start"), F.col("billing_period_end"))
    wh = (F.col("total_kwh") * 1000).cast("bigint")
    level = F.struct((wh / days).alias("level"), "consumption_id", wh.alias("wh"), days.cast("bigint").alias("days"), "retailer_id", "billing_month", "expected_delivery_charge")
    per_icp = bills.where(days >= 1).where("total_kwh IS NOT NULL").groupBy("icp_id").agg(F.array_sort(F.collect_list(level)).alias("all"))
    placed = per_icp.where(F.size("all") > 3).select("icp_id", "all", F.posexplode("all").alias("at", "r"))

    def other(place: str) -> Column:
        """The reading at a place, from 0, among all but the current one."""
        return F.expr(f"all[CAST({place} + IF({place} >= at, 1, 0) AS INT)]")

    # Of n others, the middle ones are at (n - 1) div 2 and n div 2.
    middle = placed.select("icp_id", "r", other("((size(all) - 2) div 2)").alias("a"), other("((size(all) - 1) div 2)").alias("b"))

    # normal = (a.wh / a.days + b.wh / b.days) / 2, brought to one denominator.
    sums = middle.withColumns(
        {
            "top": F.expr("CAST(a.wh AS DECIMAL(20,0)) * b.days + CAST(b.wh AS DECIMAL(20,0)) * a.days"),
            "bottom": F.expr("2 * a.days * b.days"),
        }
    ).where("top > 0")
    judged = sums.withColumns(
        {
            "reading": F.expr("CAST(r.wh AS DECIMAL(20,0)) * CAST(bottom AS DECIMAL(12,0))"),
            "normal": F.expr("CAST(top AS DECIMAL(30,0)) * CAST(r.days AS DECIMAL(7,0))"),
        }
    )
    direction = F.when(F.col("reading") > F.col("normal") * factor, "HIGH").when(F.col("reading") * factor < F.col("normal"), "LOW")
    daily = (F.col("r.wh") / 1000) / F.col("r.days")
    normal = F.col("top").cast("double") / F.col("bottom") / 1000
    return judged.withColumn("direction", direction).where("direction IS NOT NULL").select(
        "r.consumption_id",
        "icp_id",
        "r.retailer_id",
        "r.billing_month",
        "direction",
        daily.alias("daily_kwh"),
        normal.alias("normal_kwh"),
        (daily / normal).alias("ratio"),
        "r.expected_delivery_charge",
    )


def _closing_time(month: Column, day: int) -> Column:
    """00:00 UTC on the given day of the next month, whatever the session's zone."""
    closing = F.date_add(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), day - 1)
    return F.timestamp_seconds(F.unix_date(closing).cast("long") * 86_400)


def estimated_readings(unread: DataFrame, known: DataFrame) -> DataFrame:
    """A reading for every unread connection-month that has an earlier one: its daily usage carried on over the month's live days.

    ``unread`` holds icp_id, billing_month and the live days from ``live_from`` to
    ``live_to``; ``known`` is the feed, of which each month uses what was received before ``closes``.
    """
    pairs = unread.join(known, "icp_id").where("received_at < closes")
    current = pairs.groupBy("icp_id", "month", "live_from", "live_to", "consumption_id").agg(
        F.max_by(F.struct("billing_period_start", "billing_period_end", *BAND_KWH_COLUMNS), "received_at").alias("r")
    )
    days = inclusive_days(F.col("r.billing_period_start"), F.col("r.billing_period_end"))
    earlier = current.withColumn("days", days).where((F.col("days") >= 1) & (F.col("r.billing_period_start") < F.to_date(F.concat("month", F.lit("-01")))))
    latest = earlier.groupBy("icp_id", "month", "live_from", "live_to").agg(
        F.max_by(F.struct("r.*", "days"), F.struct("r.billing_period_start", "consumption_id")).alias("r")
    )
    live = inclusive_days(F.col("live_from"), F.col("live_to"))
    bands = {c: quotient(F.coalesce(F.col(f"r.{c}"), F.lit(0)) * live, F.col("r.days"), 3).cast("decimal(12,3)") for c in BAND_KWH_COLUMNS}
    total = sum(bands.values(), F.lit(0)).cast("decimal(12,3)")
    values = bands | {
        "consumption_id": consumption_key(F.col("icp_id"), F.col("month")),
        "icp_id": F.col("icp_id"),
        "billing_month": F.col("month"),
        "billing_period_start": F.col("live_from"),
        "billing_period_end": F.col("live_to"),
        "icp_days": live.cast("int"),
        "total_kwh": total,
    }
    return latest.select(*[values[c].alias(c) for c in RATED_USAGE_COLUMNS])


def closed_months(icp_master: DataFrame, rules: AuditRules = DEFAULT_RULES, closing_day: int = MONTHS_CLOSE_ON_DAY) -> DataFrame:
    """Live connection-months with their live days and the time at which the month's books close."""
    master = resolved_master(icp_master)
    month_start = F.to_date(F.concat("month", F.lit("-01")))
    live = expected_months(master, rules).withColumnRenamed("billing_month", "month").drop("retailer_id")
    return live.join(master.select("icp_id", "connection_start_date", "connection_end_date"), "icp_id").select(
        "icp_id",
        "month",
        F.greatest("connection_start_date", month_start).alias("live_from"),
        F.least(F.coalesce("connection_end_date", F.last_day(month_start)), F.last_day(month_start)).alias("live_to"),
        _closing_time(F.col("month"), closing_day).alias("closes"),
    ).where("live_from <= live_to")


def month_end_estimates(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES, closing_day: int = MONTHS_CLOSE_ON_DAY
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(live connection-months, bills rated from the readings known at each month's close, estimated bills of the others)."""
    live = closed_months(icp_master, rules, closing_day)
    known = consumption.where(F.col("received_at") < _closing_time(F.col("billing_month"), closing_day))
    bills = rate_usage(known, icp_master, price_schedule, rules)
    read = known.select("icp_id", F.col("billing_month").alias("month")).distinct()
    unread = live.join(read, ["icp_id", "month"], "left_anti")
    estimated = expected_bills_from_priced(with_prices(estimated_readings(unread, consumption), icp_master, price_schedule, rules))
    return live, bills, estimated.select(*bills.columns)


def month_end_accrual(live: DataFrame, bills: DataFrame, estimated: DataFrame, final_bills: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per month: revenue of the readings known at its close, estimated revenue, and what the estimated connections were billed later.

    ``live``, ``bills`` and ``estimated`` come from :func:`month_end_estimates`;
    ``final_bills`` are the expected bills of all readings.
    """
    keys = ["icp_id", "billing_month"]

    def revenue(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.coalesce(F.sum("expected_delivery_charge"), F.lit(0)).alias(name))

    joined = (
        live.select("icp_id", F.col("month").alias("billing_month"))
        .join(revenue(bills, "read"), keys, "left")
        .join(revenue(estimated, "estimated"), keys, "left")
        .join(revenue(final_bills, "later"), keys, "left")
    )
    totals = joined.groupBy("billing_month").agg(
        F.count("read").alias("read_connections"),
        F.sum("read").alias("read_revenue"),
        F.count("estimated").alias("estimated_connections"),
        F.sum("estimated").alias("estimated_revenue"),
        F.count_if(F.col("read").isNull() & F.col("estimated").isNull()).alias("no_estimate_connections"),
        F.sum(F.when(F.col("estimated").isNotNull(), F.col("later"))).alias("later_revenue"),
    )
    first, last = (dt.date.fromisoformat(f"{month}-01") for month in (rules.first_billing_month, rules.last_billing_month))
    months = live.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("day"))
    every = months.select(F.date_format("day", "yyyy-MM").alias("billing_month")).join(totals, "billing_month", "left")

    def money(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(18,2)").alias(name)

    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return every.select(
        "billing_month", number("read_connections"), money("read_revenue"), number("estimated_connections"), money("estimated_revenue"),
        number("no_estimate_connections"), money("later_revenue"),
    )
