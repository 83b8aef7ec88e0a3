"""The usage feed: current readings, repeats and corrections, feed profile.

A billing month may be read several times: a redelivered row is an exact copy,
a corrected reading arrives later with a new ``received_at``. The current
reading of a bill is the one received last. Everything here starts with a
grouped aggregate, so Spark combines rows map-side before the shuffle and a
bill with many copies never concentrates in one task; the only window runs
over a bill's few distinct receipts, after the copies are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.config import BAND_KWH_COLUMNS, DEFAULT_RULES, AuditRules
from wattaudit.sources.tables import MONTHLY_CONSUMPTION

USAGE_COLUMNS: tuple[str, ...] = tuple(f.name for f in MONTHLY_CONSUMPTION.fields)


def current_readings(consumption: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``consumption_id``: the reading with the latest ``received_at``.

    Rows equal in ``consumption_id`` and ``received_at`` are copies, so the
    choice among ties does not matter. ``columns`` narrows the carried row to
    what the caller needs, which keeps the aggregation buffer small.
    """
    keep = [c for c in (columns or USAGE_COLUMNS) if c != "consumption_id"]
    latest = F.max_by(F.struct(*keep), F.col("received_at")).alias("r")
    return consumption.groupBy("consumption_id").agg(latest).select("consumption_id", "r.*")


def current_usage_versions(consumption: DataFrame) -> DataFrame:
    """Current readings with ``version_count`` (distinct receipts) and ``first_received_at``.

    Copies are collapsed per (bill, receipt time) first, so the count of
    versions needs no distinct aggregate over raw rows.
    """
    per_receipt = consumption.groupBy("consumption_id", "received_at").agg(
        F.max(F.struct(*USAGE_COLUMNS)).alias("r")
    )
    return per_receipt.groupBy("consumption_id").agg(
        F.max_by(F.col("r"), F.col("received_at")).alias("r"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("received_at").alias("first_received_at"),
    ).select("r.*", "version_count", "first_received_at")


def _receipts(consumption: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """One row per (bill, receipt time): the feed's copies collapsed map-side.

    Rows equal in ``consumption_id`` and ``received_at`` are copies of one
    reading, so each group is exactly one distinct row of the feed.
    """
    return consumption.groupBy("consumption_id", "received_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("billing_month").alias("billing_month"),
        F.first("icp_id").alias("icp_id"),
        F.first("total_kwh").alias("total_kwh"),
        F.max(late_arrival(F.col("received_at"), F.col("billing_period_end"), rules).cast("int")).alias("late"),
        F.max(any_band_null().cast("int")).alias("null_band"),
    )


def usage_duplicates(consumption: DataFrame) -> DataFrame:
    """Bills read more than once: exact redeliveries versus corrected readings."""
    per_bill = _receipts(consumption).groupBy("consumption_id").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_readings"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("total_kwh", "received_at").alias("total_kwh_first"),
        F.max_by("total_kwh", "received_at").alias("total_kwh_last"),
    )
    return per_bill.where(F.col("row_count") > 1).select(
        "consumption_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_readings").cast("bigint").alias("distinct_readings"),
        (F.col("row_count") - F.col("distinct_readings")).cast("bigint").alias("exact_repeats"),
        (F.col("distinct_readings") > 1).alias("corrected"),
        "first_received_at",
        "last_received_at",
        "total_kwh_first",
        "total_kwh_last",
        (F.col("total_kwh_last") - F.col("total_kwh_first")).cast(T.DecimalType(13, 3)).alias("kwh_change"),
    )


def lateness_deadline(period_end, rules: AuditRules = DEFAULT_RULES):
    """The first instant, at 00:00 UTC whatever the session's zone, at which a reading for a period counts as late."""
    return F.timestamp_seconds(F.unix_date(F.date_add(period_end, rules.late_after_days + 1)).cast("long") * 86_400)


def late_arrival(received_at, period_end, rules: AuditRules = DEFAULT_RULES):
    """True when a reading arrived more than ``late_after_days`` after its period's last day."""
    return received_at >= lateness_deadline(period_end, rules)


def any_band_null():
    cond = F.lit(False)
    for c in BAND_KWH_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def usage_month_profile(consumption: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Feed volumes and quality per billing month.

    Copies collapse per (bill, receipt) first; a window over a bill's few
    receipts marks the current one; then bills and months are summed.
    """
    receipts = _receipts(consumption, rules)
    by_bill = Window.partitionBy("consumption_id")
    receipts = receipts.withColumn("is_current", F.col("received_at") == F.max("received_at").over(by_bill))
    per_bill = receipts.groupBy("billing_month", "consumption_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("receipts"),
        F.sum("late").alias("late"),
        F.sum(F.col("rows") * F.col("null_band")).alias("null_band"),
        F.sum(F.col("rows") * F.col("late")).alias("late_rows"),
        F.sum(F.when(F.col("is_current"), F.col("total_kwh"))).alias("current_kwh"),
    )
    monthly = per_bill.groupBy("billing_month").agg(
        F.sum("rows").cast("bigint").alias("feed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_bills"),
        F.sum("receipts").alias("distinct_rows"),
        F.count_if(F.col("receipts") > 1).cast("bigint").alias("corrected_bills"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("null_band").cast("bigint").alias("null_band_rows"),
        F.sum("current_kwh").alias("current_total_kwh"),
    )
    icps = (
        consumption.select("billing_month", "icp_id").distinct()
        .groupBy("billing_month").agg(F.count("icp_id").cast("bigint").alias("distinct_icps"))
    )
    return monthly.join(icps, "billing_month", "left").select(
        "billing_month",
        "feed_rows",
        "distinct_bills",
        F.coalesce("distinct_icps", F.lit(0)).cast("bigint").alias("distinct_icps"),
        (F.col("feed_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "corrected_bills",
        "late_rows",
        "null_band_rows",
        F.col("current_total_kwh").cast(T.DecimalType(22, 3)).alias("current_total_kwh"),
    )
