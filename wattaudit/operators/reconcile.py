"""Reconciliation: expected bills against billed totals, judged, diagnosed and triaged.

Both sides arrive hash-partitioned on ``consumption_id`` by their own
aggregates, so the full outer join adds no shuffle of its own, unless the
connection master is too large to broadcast and moved the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.config import DEFAULT_RULES, ISSUE_STATUS_OPEN, AuditRules
from wattaudit.functions.expressions import lookup, priority
from wattaudit.functions.sequence import format_id, with_sequence
from wattaudit.operators.billed import billed_bills
from wattaudit.operators.rating import expected_bills

RECONCILIATION_COLUMNS: tuple[str, ...] = (
    "consumption_id",
    "presence",
    "icp_id",
    "retailer_id",
    "price_category_code",
    "billing_month",
    "billing_period_start",
    "price_year",
    "expected_delivery_charge_unrounded",
    "expected_delivery_charge",
    "system_billed_amount_unrounded",
    "system_billed_amount",
    "system_line_count",
    "billing_variance_unrounded",
    "billing_variance",
    "absolute_variance",
    "variance_direction",
    "validation_status",
    "detected_issue_type",
    "total_kwh",
)


def assess_variance(df: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Add variance, direction and status from the two unrounded totals."""
    tol = f"CAST('{rules.variance_tolerance}' AS DECIMAL(22,8))"
    v = "billing_variance_unrounded"
    return df.withColumn(
        v, F.expr("CAST(system_billed_amount_unrounded - expected_delivery_charge_unrounded AS DECIMAL(23,8))")
    ).withColumns(
        {
            "billing_variance": F.expr(f"CAST(round({v}, 2) AS DECIMAL(18,2))"),
            "absolute_variance": F.expr(f"CAST(round(abs({v}), 2) AS DECIMAL(18,2))"),
            "variance_direction": F.expr(
                f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} > {tol} THEN 'Overbilled' "
                f"WHEN {v} < -{tol} THEN 'Underbilled' ELSE 'No material variance' END"
            ),
            "validation_status": F.expr(f"CASE WHEN abs({v}) <= {tol} THEN 'PASS' ELSE 'REVIEW' END"),
        }
    )


def reconcile_frames(
    expected: DataFrame, billed: DataFrame, rules: AuditRules = DEFAULT_RULES, carried: tuple[str, ...] = ("region",)
) -> DataFrame:
    """Full outer match of expected bills and billed bills, with presence, judgement and cause.

    ``expected`` carries rate_usage's columns plus ``total_kwh``. ``billed`` is
    :func:`wattaudit.operators.billed.billed_bills`. Further columns of either
    side that ``carried`` names are kept.
    """
    e = expected.withColumn("_exp", F.lit(True))
    b = billed.withColumn("_bil", F.lit(True))
    joined = e.join(b, "consumption_id", "full")

    def side(name: str) -> str:
        return f"CASE WHEN _exp IS NOT NULL THEN {name} ELSE b_{name} END AS {name}"

    extra = [name for name in carried if name in expected.columns or name in billed.columns]
    out = joined.selectExpr(
        "consumption_id",
        "CASE WHEN _exp IS NOT NULL AND _bil IS NOT NULL THEN 'both' "
        "WHEN _exp IS NOT NULL THEN 'expected_only' ELSE 'billed_only' END AS presence",
        side("icp_id"),
        side("retailer_id"),
        "price_category_code",
        side("billing_month"),
        side("billing_period_start"),
        "price_year",
        "expected_delivery_charge_unrounded",
        "expected_delivery_charge",
        "system_billed_amount_unrounded",
        "system_billed_amount",
        "system_line_count",
        "detected_issue_type",
        "total_kwh",
        *extra,
    )
    return assess_variance(out, rules)


def reconciliation(
    consumption: DataFrame,
    icp_master: DataFrame,
    price_schedule: DataFrame,
    detail: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """The reconciliation with ``region`` kept for reporting."""
    bills = expected_bills(consumption, icp_master, price_schedule, rules).select(
        "consumption_id",
        "icp_id",
        "retailer_id",
        "price_category_code",
        "region",
        "billing_month",
        "billing_period_start",
        "price_year",
        "expected_delivery_charge_unrounded",
        "expected_delivery_charge",
        "total_kwh",
    )
    return reconcile_frames(bills, billed_bills(detail, rules), rules)


def reconcile_billing(
    consumption: DataFrame,
    icp_master: DataFrame,
    price_schedule: DataFrame,
    detail: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """One row per bill on either side: totals, variance, direction, status and root cause."""
    return reconciliation(consumption, icp_master, price_schedule, detail, rules).select(*RECONCILIATION_COLUMNS)


RECONCILIATION_SCHEMA = T.StructType(
    [
        T.StructField("consumption_id", T.StringType()),
        T.StructField("presence", T.StringType()),
        T.StructField("icp_id", T.StringType()),
        T.StructField("retailer_id", T.StringType()),
        T.StructField("price_category_code", T.StringType()),
        T.StructField("billing_month", T.StringType()),
        T.StructField("billing_period_start", T.DateType()),
        T.StructField("price_year", T.IntegerType()),
        T.StructField("expected_delivery_charge_unrounded", T.DecimalType(22, 8)),
        T.StructField("expected_delivery_charge", T.DecimalType(18, 2)),
        T.StructField("system_billed_amount_unrounded", T.DecimalType(22, 8)),
        T.StructField("system_billed_amount", T.DecimalType(18, 2)),
        T.StructField("system_line_count", T.LongType()),
        T.StructField("billing_variance_unrounded", T.DecimalType(23, 8)),
        T.StructField("billing_variance", T.DecimalType(18, 2)),
        T.StructField("absolute_variance", T.DecimalType(18, 2)),
        T.StructField("variance_direction", T.StringType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("detected_issue_type", T.StringType()),
        T.StructField("total_kwh", T.DecimalType(12, 3)),
    ]
)

EXCEPTION_LOG_COLUMNS: tuple[str, ...] = (
    "issue_id",
    "consumption_id",
    "icp_id",
    "retailer_id",
    "billing_month",
    "price_category_code",
    "expected_delivery_charge",
    "system_billed_amount",
    "billing_variance",
    "variance_direction",
    "detected_issue_type",
    "priority",
    "recommended_action",
    "issue_status",
)


def review_queue(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """REVIEW bills with priority, remedy and status, not yet numbered."""
    return recon.where(F.col("validation_status") == "REVIEW").withColumns(
        {
            "priority": priority(F.col("absolute_variance"), rules.low_limit, rules.medium_limit),
            "recommended_action": lookup(rules.actions, F.col("detected_issue_type")),
            "issue_status": F.lit(ISSUE_STATUS_OPEN),
        }
    )


def exception_log_from(recon: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Number the review queue by period start, ICP and bill (nulls last) as ISS001, ISS002, ..."""
    queue = review_queue(recon, rules)
    order = [
        F.col("billing_period_start").asc_nulls_last(),
        F.col("icp_id").asc_nulls_last(),
        F.col("consumption_id").asc_nulls_last(),
    ]
    numbered = with_sequence(queue, order, "_n")
    return numbered.withColumn("issue_id", format_id("ISS", F.col("_n"), 3)).select(*EXCEPTION_LOG_COLUMNS)


def exception_log(
    consumption: DataFrame,
    icp_master: DataFrame,
    price_schedule: DataFrame,
    detail: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    return exception_log_from(reconciliation(consumption, icp_master, price_schedule, detail, rules), rules)


def bill_presence_gaps(recon: DataFrame, icp_master: DataFrame) -> DataFrame:
    """Bills on one side only: readings never billed and bills without any reading."""
    gaps = recon.where(F.col("presence") != "both")
    known = icp_master.select("icp_id").distinct().withColumn("_known", F.lit(True))
    return gaps.join(known, "icp_id", "left").select(
        "consumption_id",
        F.when(F.col("presence") == "expected_only", "unbilled").otherwise("unread").alias("side"),
        "icp_id",
        "retailer_id",
        "billing_month",
        F.when(F.col("presence") == "expected_only", F.col("expected_delivery_charge_unrounded"))
        .otherwise(F.col("system_billed_amount_unrounded"))
        .alias("amount"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("icp_known"),
    )
