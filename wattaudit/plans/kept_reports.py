"""Reports that stay current while data arrives: KPI tables, and the register of review issues.

Both follow the incremental reconciliation of :mod:`wattaudit.plans.incremental`.
Its tables keep every version, so each batch compares the bills it touched as
they were before and after it, and changes the reports by the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.config import DEFAULT_RULES, ISSUE_STATUS_OPEN, AuditRules
from wattaudit.functions.sequence import format_id, with_sequence
from wattaudit.operators.reconcile import RECONCILIATION_SCHEMA
from wattaudit.operators.reporting import KPI_MEASURES, kpi_measures, kpi_sums
from wattaudit.plans.incremental import merge_reconcile_batch, touched_bills
from wattaudit.plans.keyed_state import KeyedState, content_name
from wattaudit.plans.workspace import join_path

KPI_TABLES: dict[str, list[str]] = {"month": ["billing_month", "price_year"], "retailer": ["retailer_id"], "category": ["price_category_code"]}
KPI_DIMENSIONS = ["billing_month", "price_year", "retailer_id", "price_category_code"]
COUNTS = ["bill_count", "exception_count", "passed_bill_count", "kwh_bills", "exp_bills", "sys_bills"]
AMOUNTS = ["kwh", "exp", "sys", "net", "abs", "over", "under"]
KPI_STATE = T.StructType(
    [T.StructField("group", T.StringType()), T.StructField("kpi_table", T.StringType())]
    + [T.StructField(d, T.IntegerType() if d == "price_year" else T.StringType()) for d in KPI_DIMENSIONS]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
    + [T.StructField(a, T.DecimalType(38, 8)) for a in AMOUNTS]
)
ISSUES = T.StructType(
    [
        T.StructField("consumption_id", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("opened_batch", T.IntegerType()),
        # Null while the bill is under review.
        T.StructField("last_review_batch", T.IntegerType()),
        T.StructField("detected_issue_type", T.StringType()),
        T.StructField("billing_variance", T.DecimalType(18, 2)),
    ]
)


def _before_and_after(spark: SparkSession, recon_dir: str, batch_id: str, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The touched bills as reconciled before and after the batch."""
    state = KeyedState(spark, recon_dir)
    version = state.versions()[batch_id]
    return tuple(state.current("reconciliation", RECONCILIATION_SCHEMA, touched=touched, upto=v) for v in (version - 1, version))


def _signed_sums(recon: DataFrame, sign: int, rules: AuditRules) -> DataFrame:
    """The bills' sums for every group of every KPI table, added (1) or taken out (-1)."""
    tables = []
    for name, dims in KPI_TABLES.items():
        own = {d: F.col(d) if d in dims else F.lit(None).cast(KPI_STATE[d].dataType) for d in KPI_DIMENSIONS}
        # Null and empty text name different groups.
        group = F.to_json(F.struct(F.lit(name).alias("table"), *dims))
        amounts = [(F.coalesce(F.col(c), F.lit(0)) * sign).cast(KPI_STATE[c].dataType).alias(c) for c in COUNTS + AMOUNTS]
        sums = kpi_sums(recon, dims, rules)
        tables.append(sums.select(group.alias("group"), F.lit(name).alias("kpi_table"), *[own[d].alias(d) for d in KPI_DIMENSIONS], *amounts))
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def _added_up(sums: DataFrame) -> DataFrame:
    keys = ["group", "kpi_table", *KPI_DIMENSIONS]
    return sums.groupBy(*keys).agg(*[F.sum(c).cast(KPI_STATE[c].dataType).alias(c) for c in COUNTS + AMOUNTS])


def merge_kpi_batch(
    spark: SparkSession, state_dir: str, number: int, readings: DataFrame, lines: DataFrame, icps: DataFrame, prices: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> int:
    """Merge batch ``number`` into the reconciliation and, by what it changed there, into the KPI tables; returns their version."""
    recon_dir, kpis = join_path(state_dir, "reconcile"), KeyedState(spark, join_path(state_dir, "kpis"))
    batch_id = f"{number}-{content_name(readings, lines)}"
    merge_reconcile_batch(spark, recon_dir, readings, lines, icps, prices, batch_id, rules)
    if not kpis.holds(batch_id):
        before, after = _before_and_after(spark, recon_dir, batch_id, touched_bills(KeyedState(spark, recon_dir), batch_id))
        changes = _added_up(_signed_sums(before, -1, rules).unionByName(_signed_sums(after, 1, rules))).persist()
        known = kpis.current("sums", KPI_STATE, "group", touched=changes)
        kpis.write("sums", _added_up(known.unionByName(changes)).where("bill_count <> 0"), "group", batch_id, changes)
        kpis.commit(batch_id)
        changes.unpersist()
    return kpis.versions()[batch_id]


def kpi_tables(spark: SparkSession, state_dir: str, version: int | None = None) -> DataFrame:
    """The kept KPI tables in one, as they are now or were at a version."""
    sums = KeyedState(spark, join_path(state_dir, "kpis")).current("sums", KPI_STATE, "group", upto=version)
    # An amount that none of a group's bills has is unknown, not 0.
    for amount in ("kwh", "exp", "sys"):
        sums = sums.withColumn(amount, F.when(F.col(f"{amount}_bills") > 0, F.col(amount)))
    return kpi_measures(sums, ["kpi_table", *KPI_DIMENSIONS]).select("kpi_table", *KPI_DIMENSIONS, *KPI_MEASURES)


def merge_issue_batch(
    spark: SparkSession, state_dir: str, number: int, readings: DataFrame, lines: DataFrame, icps: DataFrame, prices: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> None:
    """Merge batch ``number`` into the reconciliation, number the bills that newly need a review, and close or reopen known issues."""
    recon_dir, register = join_path(state_dir, "reconcile"), KeyedState(spark, join_path(state_dir, "register"))
    batch_id = f"{number}-{content_name(readings, lines)}"
    merge_reconcile_batch(spark, recon_dir, readings, lines, icps, prices, batch_id, rules)
    if register.holds(batch_id):
        return
    touched = touched_bills(KeyedState(spark, recon_dir), batch_id)
    _, bills = _before_and_after(spark, recon_dir, batch_id, touched)
    known = register.current("issues", ISSUES, touched=touched)
    review = F.col("validation_status") == "REVIEW"

    entrants = bills.where(review).join(known, "consumption_id", "left_anti")
    order = [F.col(c).asc_nulls_last() for c in ("billing_period_start", "icp_id", "consumption_id")]
    given = register.current("issues", ISSUES).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    opened = with_sequence(entrants, order, "place").select(
        "consumption_id",
        (F.col("place") + given).alias("number"),
        F.lit(number).alias("opened_batch"),
        F.lit(None).cast("int").alias("last_review_batch"),
        "detected_issue_type",
        "billing_variance",
    )
    bill = bills.select("consumption_id", review.alias("open"), F.struct("detected_issue_type", "billing_variance").alias("bill"))
    latest = F.when(F.col("open"), F.col("bill")).otherwise(F.struct("detected_issue_type", "billing_variance"))
    followed = known.join(bill, "consumption_id").select(
        "consumption_id",
        "number",
        "opened_batch",
        F.when(~F.col("open"), F.coalesce("last_review_batch", F.lit(number - 1))).alias("last_review_batch"),
        latest["detected_issue_type"].alias("detected_issue_type"),
        latest["billing_variance"].alias("billing_variance"),
    )
    register.write("issues", opened.unionByName(followed), "consumption_id", batch_id)
    register.commit(batch_id)


def issue_register(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every issue ever opened, with its lasting number, and whether its bill is still under review."""
    register = KeyedState(spark, join_path(state_dir, "register"))
    batches = sum(not entry.base for entry in register.log())
    is_open = F.col("last_review_batch").isNull()
    return register.current("issues", ISSUES).select(
        format_id("ISS", F.col("number"), 3).alias("issue_id"),
        "consumption_id",
        "opened_batch",
        F.coalesce("last_review_batch", F.lit(batches)).alias("last_review_batch"),
        "detected_issue_type",
        "billing_variance",
        F.when(is_open, ISSUE_STATUS_OPEN).otherwise("Closed").alias("issue_status"),
    )
