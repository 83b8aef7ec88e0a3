"""Control testing: inject known defects into clean rated bills and score the detectors.

The billed lines are built from the engine's own rated lines, so on them the
billing system is exactly right; five defect types are then applied to
disjoint sets of target bills, everything is reconciled and classified, and
the labels are scored against the truth table.

Targets are drawn repeatably: per defect type, the bills with the smallest
MD5 of ``type:consumption_id``, independent of partitioning and row order.
One pass ranks the bills for all types (each partition keeps its best rows
before the shuffle), and because a type can lose at most the picks of earlier
types, the top ``(position + 1) * k`` candidates of each type are enough; only
that bounded candidate set is resolved in draw order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattaudit.config import (
    BAND_KWH_COLUMNS,
    CALCULATION_ERROR,
    CATEGORY_SWAPS,
    COMPONENTS,
    DEFAULT_RULES,
    DEFECT_DRAW_ORDER,
    DUPLICATE_CONSUMPTION,
    FIXED_CHARGE,
    INCORRECT_ICP_DAYS,
    OLD_PRICE_APPLIED,
    WRONG_PRICE_CATEGORY,
    AuditRules,
)
from wattaudit.functions.expressions import dec, dp5, exact, lookup
from wattaudit.functions.sequence import ensure_checkpoint_dir, format_id, with_sequence
from wattaudit.functions.sizing import bounded_broadcast
from wattaudit.operators.billed import billed_bills
from wattaudit.operators.reconcile import reconcile_frames
from wattaudit.sources.tables import EXACT, PRICE, QTY

# Draws per type are small, so the target table is broadcast to the lines
# when its count is within this bound.
TARGET_ROW_BOUND = 1_000_000


def eligible_bills(bills: DataFrame) -> DataFrame:
    """Bills whose six lines all carry a price and a quantity."""
    quantities_present = F.col("icp_days").isNotNull()
    for c in BAND_KWH_COLUMNS:
        quantities_present = quantities_present & F.col(c).isNotNull()
    return bills.where((F.col("component_count") == len(COMPONENTS)) & quantities_present)


def _hash(defect_type: str) -> Column:
    return F.md5(F.concat(F.lit(defect_type + ":"), F.col("consumption_id")))


def repeated_component(rules: AuditRules = DEFAULT_RULES) -> Column:
    """The line of a bill that a duplicate repeats: Peak, or the fixed charge where repeating Peak would change nothing material."""
    peak = exact(F.col("peak_kwh") * F.col("tariff")["Peak"].getField("delivery_price"))
    return F.when(F.abs(peak) <= dec(rules.variance_tolerance), F.lit(FIXED_CHARGE)).otherwise(F.lit("Peak"))


def defect_targets(bills: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per defect type, in draw order, the k unused eligible bills with the smallest hash."""
    return draw_targets(bills, rules).drop("repeated")


def draw_targets(bills: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """:func:`defect_targets`, with the component of each bill that a duplicate would repeat."""
    k = rules.defects_per_type
    by_hash = Window.partitionBy("defect_type").orderBy("h", "consumption_id")
    draws = []
    for position, defect in enumerate(DEFECT_DRAW_ORDER):
        entry = F.struct(F.lit(defect).alias("defect_type"), _hash(defect).alias("h"), F.lit((position + 1) * k).alias("wanted"))
        draws.append(F.when(F.col("price_year") == rules.new_version, entry) if defect == OLD_PRICE_APPLIED else entry)
    hashed = eligible_bills(bills).select("consumption_id", repeated_component(rules).alias("repeated"), F.inline(F.array_compact(F.array(*draws))))
    ranked = hashed.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= len(DEFECT_DRAW_ORDER) * k)
    ensure_checkpoint_dir(bills.sparkSession)
    # A few rows per type are left; in one partition, the draws below need no shuffles.
    candidates = ranked.where("place <= wanted").select("consumption_id", "repeated", "defect_type", "h").coalesce(1).checkpoint(eager=True)
    picked = None
    for defect in DEFECT_DRAW_ORDER:
        pool = candidates.where(F.col("defect_type") == defect)
        if picked is not None:
            pool = pool.join(picked.select("consumption_id"), "consumption_id", "left_anti")
        draw = pool.withColumn("draw_rank", F.row_number().over(by_hash)).where(F.col("draw_rank") <= k)
        picked = draw if picked is None else picked.unionByName(draw)
    return picked.select("consumption_id", "defect_type", F.col("draw_rank").cast("int").alias("draw_rank"), "repeated")


BILLED_LINE_COLUMNS: tuple[str, ...] = (
    "system_line_id",
    "consumption_id",
    "icp_id",
    "retailer_id",
    "billing_month",
    "billing_period_start",
    "billing_period_end",
    "icp_days",
    "component_name",
    "expected_price_category_code",
    "expected_price_year",
    "applied_price_category_code",
    "applied_price_year",
    "system_component_code",
    "system_quantity",
    "system_delivery_price",
    "system_charge_unrounded",
)


def as_billed_lines(lines: DataFrame) -> DataFrame:
    """Rated lines in the billing system's layout, applied labels equal to expected.

    Line ids are derived from the bill and component, so they are stable
    across runs and need no global numbering.
    """
    return lines.select(
        F.xxhash64("consumption_id", "component_name").alias("system_line_id"),
        "consumption_id",
        "icp_id",
        "retailer_id",
        "billing_month",
        "billing_period_start",
        "billing_period_end",
        "icp_days",
        "component_name",
        F.col("price_category_code").alias("expected_price_category_code"),
        F.col("price_year").alias("expected_price_year"),
        F.col("price_category_code").alias("applied_price_category_code"),
        F.col("price_year").alias("applied_price_year"),
        F.col("component_code").alias("system_component_code"),
        F.col("quantity").alias("system_quantity"),
        F.col("delivery_price").alias("system_delivery_price"),
        F.col("expected_charge_unrounded").alias("system_charge_unrounded"),
    )


def inject_defects(billed: DataFrame, targets: DataFrame, tariff: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Apply each target's defect to its billed lines.

    ``tariff`` is the pivoted lookup of
    :func:`wattaudit.operators.tariffs.tariff_lookup`. Re-priced lines take the
    price of the same component under another version or category. A duplicate
    repeats the component named in ``repeated``, or Peak if targets lack that column.
    """
    if "repeated" not in targets.columns:
        targets = targets.withColumn("repeated", F.lit("Peak"))
    t = bounded_broadcast(targets.select("consumption_id", "defect_type", "repeated"), TARGET_ROW_BOUND)
    lines = billed.join(t, "consumption_id", "left")
    defect = F.col("defect_type")
    is_fixed = F.col("component_name") == FIXED_CHARGE
    reprice_year = F.when(defect == OLD_PRICE_APPLIED, F.lit(rules.old_version)).otherwise(F.col("applied_price_year"))
    reprice_category = F.when(
        defect == WRONG_PRICE_CATEGORY, lookup(CATEGORY_SWAPS, F.col("applied_price_category_code"))
    ).otherwise(F.col("applied_price_category_code"))
    lines = lines.withColumns({"_year": reprice_year.cast("int"), "_category": reprice_category})
    lookup_side = tariff.select(F.col("price_year").alias("_year"), F.col("price_category_code").alias("_category"), "tariff")
    lines = lines.join(lookup_side, ["_year", "_category"], "left")
    repriced = defect.isin(OLD_PRICE_APPLIED, WRONG_PRICE_CATEGORY)
    row = F.col("tariff")[F.col("component_name")]
    quantity = F.when((defect == INCORRECT_ICP_DAYS) & is_fixed, F.col("system_quantity") + rules.days_defect).otherwise(
        F.col("system_quantity")
    ).cast(QTY)
    price = F.when(repriced, row.getField("delivery_price")).otherwise(F.col("system_delivery_price")).cast(PRICE)
    charge = F.when(
        repriced | ((defect == INCORRECT_ICP_DAYS) & is_fixed), exact(quantity * price)
    ).when((defect == CALCULATION_ERROR) & is_fixed, exact(F.col("system_charge_unrounded") + dec(rules.amount_defect))).otherwise(
        F.col("system_charge_unrounded")
    )
    out = lines.withColumns(
        {
            "applied_price_year": F.when(repriced, F.col("_year")).otherwise(F.col("applied_price_year")),
            "applied_price_category_code": F.when(repriced, F.col("_category")).otherwise(F.col("applied_price_category_code")),
            "system_component_code": F.when(repriced, row.getField("component_code")).otherwise(F.col("system_component_code")),
            "system_quantity": quantity,
            "system_delivery_price": price,
            "system_charge_unrounded": charge.cast(EXACT),
        }
    )
    # A duplicated component: its line once more, under a new line id.
    copies = F.when((defect == DUPLICATE_CONSUMPTION) & (F.col("component_name") == F.col("repeated")), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    out = out.withColumn("_copy", F.explode(copies)).withColumn(
        "system_line_id",
        F.when(F.col("_copy") == 0, F.col("system_line_id")).otherwise(F.xxhash64("consumption_id", "component_name", F.lit("repeat"))),
    )
    return out.select(*BILLED_LINE_COLUMNS)


def defect_ledger(bills: DataFrame, defective_lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Truth table: each target with its expected and defective totals and the impact."""
    billed_totals = (
        defective_lines.join(targets.select("consumption_id"), "consumption_id", "left_semi")
        .groupBy("consumption_id")
        .agg(exact(F.sum("system_charge_unrounded")).alias("system_billed_amount_unrounded"))
    )
    rows = targets.join(bills, "consumption_id").join(billed_totals, "consumption_id", "left")
    rows = rows.select(
        "consumption_id",
        "icp_id",
        "retailer_id",
        "billing_month",
        "billing_period_start",
        "expected_delivery_charge_unrounded",
        "system_billed_amount_unrounded",
        F.col("defect_type").alias("injected_exception_type"),
        dp5(F.col("system_billed_amount_unrounded") - F.col("expected_delivery_charge_unrounded")).alias("injected_financial_impact"),
    )
    order = [F.col("billing_period_start").asc_nulls_last(), F.col("icp_id").asc_nulls_last(), F.col("consumption_id").asc_nulls_last()]
    numbered = with_sequence(rows, order, "_n")
    return numbered.select(
        format_id("INJ", F.col("_n"), 3).alias("exception_id"),
        "consumption_id",
        "icp_id",
        "retailer_id",
        "billing_month",
        "expected_delivery_charge_unrounded",
        "system_billed_amount_unrounded",
        "injected_exception_type",
        "injected_financial_impact",
    )


def score_detection(recon: DataFrame, targets: DataFrame) -> DataFrame:
    """Per defect type: injected, detected, correctly classified, false positives and negatives."""
    truth = targets.select("consumption_id", F.col("defect_type").alias("truth"))
    labelled = recon.select("consumption_id", "detected_issue_type").join(truth, "consumption_id", "left")
    types = labelled.sparkSession.createDataFrame([(d,) for d in DEFECT_DRAW_ORDER], "defect_type string")
    per_label = labelled.groupBy(F.col("detected_issue_type").alias("defect_type")).agg(
        F.count(F.lit(1)).alias("detected_bills"),
        F.count_if(F.col("truth") == F.col("detected_issue_type")).alias("correct_as_label"),
    )
    per_truth = labelled.where(F.col("truth").isNotNull()).groupBy(F.col("truth").alias("defect_type")).agg(
        F.count(F.lit(1)).alias("injected_bills"),
        F.count_if(F.col("truth") == F.col("detected_issue_type")).alias("correctly_classified"),
    )
    out = types.join(per_truth, "defect_type", "left").join(per_label, "defect_type", "left").fillna(0)
    return out.select(
        "defect_type",
        F.col("injected_bills").cast("bigint").alias("injected_bills"),
        F.col("detected_bills").cast("bigint").alias("detected_bills"),
        F.col("correctly_classified").cast("bigint").alias("correctly_classified"),
        (F.col("detected_bills") - F.col("correct_as_label")).cast("bigint").alias("false_positives"),
        (F.col("injected_bills") - F.col("correctly_classified")).cast("bigint").alias("false_negatives"),
    )


def control_test_frames(
    bills: DataFrame,
    lines: DataFrame,
    tariff: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
    keep_lines: Callable[[DataFrame], DataFrame] = lambda built: built,
) -> dict[str, DataFrame]:
    """Targets, defective billed lines, ledger, reconciliation and score of one control test.

    ``bills`` are expected bills (with band columns), ``lines`` rated lines,
    ``tariff`` the pivoted tariff lookup. ``keep_lines`` may store the built
    lines and return the stored ones, which everything else then reads.
    """
    targets = draw_targets(bills, rules)
    eligible = eligible_bills(bills)
    built = as_billed_lines(lines.join(eligible.select("consumption_id"), "consumption_id", "left_semi"))
    defective = keep_lines(inject_defects(built, targets, tariff, rules))
    expected = eligible.select(
        "consumption_id", "icp_id", "retailer_id", "price_category_code", "billing_month", "billing_period_start",
        "price_year", "expected_delivery_charge_unrounded", "expected_delivery_charge", "total_kwh",
    )
    recon = reconcile_frames(expected, billed_bills(defective, rules), rules)
    return {
        "targets": targets,
        "bills": eligible,
        "billed_lines": defective,
        "ledger": defect_ledger(bills, defective, targets),
        "reconciliation": recon,
        "score": score_detection(recon, targets),
    }
