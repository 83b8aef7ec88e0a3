"""Publishing stages: compute, check, always write the evidence, publish only on a pass.

Each stage returns a :class:`StageResult` with its check report (collected:
one row per check) and the folders it wrote. The data a stage publishes is
computed once and persisted for the checks and the writes, then released.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattaudit.config import COMPONENTS, DEFAULT_RULES, DUPLICATE_CONSUMPTION, AuditRules
from wattaudit.functions.expressions import dp5
from wattaudit.operators import billed, corrections, coverage, master, quality, rating, reconcile, reporting, revenue, tariffs, usage
from wattaudit.operators.quality import report, row_rule_checks
from wattaudit.operators.relational import checked_join
from wattaudit.plans.workspace import join_path, replace_month, write_report, write_table
from wattaudit.sources.tables import BillingTables


@dataclass
class StageResult:
    """Outcome of one stage: its checks, whether it published, and what it wrote."""

    stage: str
    checks: list[dict]
    published: bool
    outputs: dict[str, str] = field(default_factory=dict)

    @property
    def failed(self) -> list[dict]:
        return [r for r in self.checks if r["test_status"] == "FAIL"]


def _gate(stage: str, checks: DataFrame, evidence_path: str, blocking: set[str] | None) -> tuple[list[dict], bool]:
    """Evaluate a report once, write it as evidence, and say whether the stage may publish."""
    collected = checks.collect()
    write_report(checks.sparkSession.createDataFrame(collected, checks.schema), evidence_path)
    rows = [r.asDict() for r in collected]
    return rows, not quality.blocking_failures(rows, blocking)


def published_rate_check(price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """P-F: the tariff holds the rates that were announced to customers."""
    matches = F.lit(False)
    for year, code, rate in rules.published_rates:
        matches = matches | ((F.col("price_year") == year) & (F.col("component_code") == code) & (F.col("delivery_price") == rate))
    found = price_schedule.where(matches).select("price_year", "component_code").distinct()
    return quality.check_row_count(found, "P-F", "Published rates are in the tariff", len(rules.published_rates))


def publish_tariff_checks(tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> StageResult:
    """Tariff invariants and the version comparison; the comparison is published on a pass."""
    checks = quality.validate_tariffs(tables.price_schedule, rules).withColumn("detail", F.lit(""))
    boundary = tariffs.boundary_checks(tables.price_schedule, rules)
    changes = tariffs.tariff_change_analysis(tables.price_schedule, rules)
    components = tables.price_schedule.select("price_category_code", "component_name").distinct().count()
    change_checks = report(
        quality.check_row_count(changes, "P-R", "One comparison row for each priced component", components),
        row_rule_checks(boundary, [quality.RowRule("P-B", "Boundary dates select the expected version", F.col("passed"))]),
        row_rule_checks(
            changes,
            [
                quality.RowRule("P-S", "Components exist in both versions", F.col("component_status") == "Existing"),
                quality.RowRule("P-N", "Both prices present", F.col("delivery_price_2025").isNotNull() & F.col("delivery_price_2026").isNotNull()),
            ],
        ),
    )
    all_checks = checks.select("test_id", "test_name", "test_status", "failure_count", "detail").unionByName(change_checks)
    all_checks = all_checks.unionByName(report(published_rate_check(tables.price_schedule, rules)))
    rows, passed = _gate("tariffs", all_checks, join_path(out_dir, "checks", "tariffs"), None)
    outputs = {"checks": join_path(out_dir, "checks", "tariffs")}
    if passed:
        outputs["price_change_analysis"] = join_path(out_dir, "price_change_analysis")
        write_table(changes, outputs["price_change_analysis"])
        write_table(boundary, join_path(out_dir, "price_effective_date_tests"))
    return StageResult("tariffs", rows, passed, outputs)


def publish_input_checks(tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES, blocking: set[str] | None = None) -> StageResult:
    """Input-quality checks I01-I15; their report is the stage's only output."""
    checks = quality.validate_inputs(tables.retailer_master, tables.icp_master, tables.monthly_consumption, tables.price_schedule, rules)
    path = join_path(out_dir, "checks", "inputs")
    rows, passed = _gate("inputs", checks, path, blocking)
    return StageResult("inputs", rows, passed, {"checks": path})


def rating_frames(tables: BillingTables, rules: AuditRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(current readings, rated lines, expected bills), sharing one priced-readings plan."""
    priced = rating.priced_readings(tables.monthly_consumption, tables.icp_master, tables.price_schedule, rules)
    current = usage.current_readings(tables.monthly_consumption, ("consumption_id",))
    return current, rating.lines_from_priced(priced), rating.expected_bills_from_priced(priced)


def publish_rating(
    tables: BillingTables,
    out_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    blocking: set[str] | None = quality.RATING_BLOCKING,
    month: str | None = None,
) -> StageResult:
    """Rate, check B01-B10 (plus conflicting master rows), and publish lines and bills.

    Lines and bills are written partitioned by ``billing_month``. With
    ``month`` only that month is checked and only its partitions are
    replaced; the other months' partitions stay untouched.
    """
    current, lines, bills = rating_frames(tables, rules)
    if month is not None:
        current = current.join(bills.where(F.col("billing_month") == month).select("consumption_id"), "consumption_id", "left_semi")
        lines = lines.where(F.col("billing_month") == month)
        bills = bills.where(F.col("billing_month") == month)
    lines = lines.select(*rating.EXPECTED_LINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    bills = bills.select(*rating.RATE_USAGE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        conflicts = master.duplicate_icp_report(tables.icp_master).where(F.col("conflicting"))
        conflict_check = row_rule_checks(conflicts, [quality.RowRule("B11", "Connections with conflicting master rows", F.lit(False))])
        checks = quality.validate_rating(current, lines, bills, rules).unionByName(report(conflict_check))
        stage = "rating" if month is None else f"rating-{month}"
        evidence = join_path(out_dir, "checks", stage)
        rows, passed = _gate(stage, checks, evidence, blocking)
        outputs = {"checks": evidence, "conflicting_icps": join_path(out_dir, "checks", stage + "-conflicting-icps")}
        write_table(conflicts, outputs["conflicting_icps"])
        if passed:
            outputs["expected_lines"] = join_path(out_dir, "expected_lines")
            outputs["expected_bills"] = join_path(out_dir, "expected_bills")
            if month is None:
                write_table(lines, outputs["expected_lines"], "billing_month")
                write_table(bills, outputs["expected_bills"], "billing_month")
            else:
                replace_month(lines, outputs["expected_lines"], month)
                replace_month(bills, outputs["expected_bills"], month)
        return StageResult(stage, rows, passed, outputs)
    finally:
        lines.unpersist()
        bills.unpersist()


def reconciliation_checks(tables: BillingTables, recon: DataFrame) -> DataFrame:
    """Whether the reconciliation holds every bill once, with the billed totals of its lines and a diagnosis."""
    lines = billed.distinct_lines(tables.system_billing_detail, ["consumption_id", "system_charge_unrounded"])
    readings = usage.current_readings(tables.monthly_consumption, ("consumption_id",))
    billed_ids = tables.system_billing_detail.select("consumption_id")
    return report(
        quality.check_rollup(lines, recon.where(F.col("system_line_count").isNotNull()), "consumption_id", "system_charge_unrounded", "system_billed_amount_unrounded", "R09", "Billed totals equal summed lines"),
        quality.check_key_coverage(readings.unionByName(billed_ids).distinct(), recon, "consumption_id", "R02", "Every bill appears once"),
        row_rule_checks(
            recon,
            [
                quality.RowRule("R02B", "Bills present on both sides", F.col("presence") == "both"),
                quality.RowRule(
                    "R11",
                    "Matched bills carry both totals and a variance",
                    F.when(
                        F.col("presence") == "both",
                        F.col("expected_delivery_charge_unrounded").isNotNull()
                        & F.col("system_billed_amount_unrounded").isNotNull()
                        & F.col("billing_variance_unrounded").isNotNull(),
                    ).otherwise(F.lit(True)),
                ),
                quality.RowRule("R12", "Billed bills carry a root cause", F.col("detected_issue_type").isNotNull() | (F.col("presence") == "expected_only")),
            ],
        ),
    )


def publish_reconciliation(tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES, blocking: set[str] | None = None) -> StageResult:
    """Reconcile, check header totals and coverage, write the reconciliation and exception log."""
    recon = reconcile.reconciliation(tables.monthly_consumption, tables.icp_master, tables.price_schedule, tables.system_billing_detail, rules)
    recon = recon.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checks = reconciliation_checks(tables, recon)
        evidence = join_path(out_dir, "checks", "reconciliation")
        rows, passed = _gate("reconciliation", checks, evidence, blocking if blocking is not None else {"R09"})
        outputs = {"checks": evidence}
        if passed:
            log = reconcile.exception_log_from(recon, rules)
            outputs["billing_reconciliation"] = join_path(out_dir, "billing_reconciliation")
            outputs["billing_exception_log"] = join_path(out_dir, "billing_exception_log")
            write_table(recon.select(*reconcile.RECONCILIATION_COLUMNS), outputs["billing_reconciliation"], "billing_month")
            write_table(log, outputs["billing_exception_log"])
        return StageResult("reconciliation", rows, passed, outputs)
    finally:
        recon.unpersist()


def reporting_checks(
    recon: DataFrame, impact: DataFrame, monthly: DataFrame, retailer: DataFrame, category: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Whether price impact and the KPI tables add up and tie to the reconciled bills."""
    kpi_rules = [
        quality.RowRule("P04", "Net variance is overbilled minus underbilled", F.abs(F.col("net_billing_variance") - (F.col("overbilled_amount") - F.col("underbilled_amount"))) <= 0.011),
        quality.RowRule("P05", "Passed plus exceptions equals bills", F.col("passed_bill_count") + F.col("exception_count") == F.col("bill_count")),
    ]
    # One-sided bills have no variance, so they take no part.
    variances = recon.where("billing_variance_unrounded is not null").groupBy("billing_month").agg(
        F.sum("billing_variance_unrounded").alias("variance"),
        F.sum("system_billed_amount_unrounded").alias("billed"),
        F.sum("expected_delivery_charge_unrounded").alias("expected"),
    )
    changed_months = [m for m in quality.expected_months_of(rules) if m >= rules.change_date.strftime("%Y-%m")]
    groups = (("M", "month", monthly, ["billing_month", "price_year"]), ("R", "retailer", retailer, ["retailer_id"]), ("C", "category", category, ["price_category_code"]))
    # Each month's revenue is rounded once, by half a cent at most.
    rounding = Decimal("0.005") * monthly.count()
    return report(
        row_rule_checks(
            impact,
            [
                quality.RowRule("P03", "Impact amounts present", F.col("old_total").isNotNull() & F.col("new_total").isNotNull()),
                quality.RowRule("P11", "Price impact is the charge at new prices minus that at old ones", F.col("impact").eqNullSafe(F.col("new_total") - F.col("old_total"))),
            ],
        ),
        row_rule_checks(
            variances, [quality.RowRule("P12", "A month's variances add up to billed minus expected revenue", F.col("variance") == F.col("billed") - F.col("expected"))]
        ),
        row_rule_checks(monthly, [quality.RowRule(f"{r.test_id}M", r.test_name + " (monthly)", r.passes) for r in kpi_rules]),
        row_rule_checks(retailer, [quality.RowRule(f"{r.test_id}R", r.test_name + " (retailer)", r.passes) for r in kpi_rules]),
        row_rule_checks(category, [quality.RowRule(f"{r.test_id}C", r.test_name + " (category)", r.passes) for r in kpi_rules]),
        quality.check_value_set(impact, "billing_month", tuple(changed_months), "P02", "Price impact covers the months after the change"),
        *[quality.check_row_count(kpis, f"P07{letter}", f"One row for each {name}", recon.select(*dims).distinct().count()) for letter, name, kpis, dims in groups],
        quality.check_control_total(monthly, "bill_count", recon.select(F.lit(1).alias("one")), "one", "P08", "Monthly bills tie to the population", rules.variance_tolerance),
        quality.check_control_total(retailer, "bill_count", recon.select(F.lit(1).alias("one")), "one", "P09", "Retailer bills tie to the population", rules.variance_tolerance),
        quality.check_control_total(monthly, "expected_revenue", recon, "expected_delivery_charge_unrounded", "P10", "Monthly revenue ties to the population", rounding),
    )


def publish_reporting(tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> StageResult:
    """Price impact and the KPI tables, checked against each other and the population."""
    recon = reconcile.reconciliation(tables.monthly_consumption, tables.icp_master, tables.price_schedule, tables.system_billing_detail, rules)
    recon = recon.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bills = rating.expected_bills(tables.monthly_consumption, tables.icp_master, tables.price_schedule, rules)
        impact = reporting.impact_by_bill(bills, tables.price_schedule, rules)
        price_impact = reporting.price_impact(impact)
        monthly = reporting.monthly_kpis(recon, rules)
        retailer = reporting.retailer_kpis(recon, rules)
        category = reporting.category_kpis(recon, rules)
        tables_out = {
            "pricing_impact_analysis": price_impact,
            "revenue_monthly_summary": monthly,
            "retailer_performance_summary": retailer,
            "category_performance_summary": category,
        }
        checks = reporting_checks(recon, impact, monthly, retailer, category, rules)
        evidence = join_path(out_dir, "checks", "reporting")
        # Unpriced bills (P03) describe the input: they are reported, and the rest is published.
        blocking = {f"{test}{table}" for test in ("P04", "P05") for table in "MRC"} | {"P08", "P09", "P10", "P11", "P12"}
        rows, passed = _gate("reporting", checks, evidence, blocking)
        outputs = {"checks": evidence}
        if passed:
            for name, df in tables_out.items():
                outputs[name] = join_path(out_dir, name)
                write_table(df, outputs[name])
        return StageResult("reporting", rows, passed, outputs)
    finally:
        recon.unpersist()


def publish_revenue_bridge(recon: DataFrame, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Write the revenue bridge and the report on whether each month's steps add up; returns the written bridge."""
    path = join_path(out_dir, "revenue_bridge")
    write_table(revenue.revenue_bridge(recon, rules), path)
    bridge = recon.sparkSession.read.parquet(path)
    adds_up = quality.RowRule("V01", "Steps of a month lead from expected to billed revenue", F.col("gap") == 0)
    write_report(report(row_rule_checks(revenue.bridge_gaps(bridge), [adds_up])), join_path(out_dir, "checks", "revenue_bridge"))
    return bridge


def publish_corrections(
    recon: DataFrame, detail: DataFrame, price_schedule: DataFrame, out_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Write corrected lines, rebilled bills and those still under review; returns the rebilled bills."""
    read = recon.sparkSession.read
    reviewed = corrections.bills_to_correct(recon).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines_path, bills_path = join_path(out_dir, "corrected_lines"), join_path(out_dir, "rebilled_bills")
        lines = detail.join(reviewed.select("consumption_id"), "consumption_id", "left_semi")
        write_table(corrections.corrected_lines(lines, price_schedule, rules), lines_path)
        write_table(corrections.rebilled(reviewed, read.parquet(lines_path), rules), bills_path)
    finally:
        reviewed.unpersist()
    bills = read.parquet(bills_path)
    write_table(bills.where("status_after = 'REVIEW'"), join_path(out_dir, "unexplained_bills"))
    return bills


def publish_exception_log(recon: DataFrame, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Write the exception log and the number of bills under review per root cause; returns the written log."""
    path = join_path(out_dir, "billing_exception_log")
    write_table(reconcile.exception_log_from(recon, rules), path)
    log = recon.sparkSession.read.parquet(path)
    write_table(reporting.issue_type_summary(log), join_path(out_dir, "issue_type_summary"))
    return log


def publish_quarantine(current: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted readings, quarantined readings with their reasons, and counts per reason; returns all judged readings."""
    judged_path = join_path(out_dir, "judged_usage")
    write_table(coverage.quarantine_flags(current, icp_master, price_schedule), judged_path)
    judged = current.sparkSession.read.parquet(judged_path)
    quarantined = judged.where(~F.col("accepted")).drop("accepted")
    write_table(judged.where("accepted").drop("accepted", "reasons"), join_path(out_dir, "accepted_usage"))
    write_table(quarantined, join_path(out_dir, "quarantined_usage"))
    per_reason = quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("readings"))
    write_report(per_reason.orderBy("reason"), join_path(out_dir, "checks", "quarantine"))
    return judged.select(*coverage.QUARANTINE_COLUMNS)


def publish_sql_parity(spark: SparkSession, tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> StageResult:
    """Register the tables and views, compare the SQL formulation with the DataFrame one."""
    from wattaudit.plans import sql_views

    sql_views.register_sources(spark, tables)
    bills = rating.rate_usage(tables.monthly_consumption, tables.icp_master, tables.price_schedule, rules)
    recon = reconcile.reconcile_billing(tables.monthly_consumption, tables.icp_master, tables.price_schedule, tables.system_billing_detail, rules)
    sql_views.register_results(spark, bills, recon)
    parity = sql_views.parity_check(spark)
    checks = parity.select(
        F.concat(F.lit("SQL-"), F.col("comparison")).alias("test_id"),
        F.concat(F.lit("SQL and DataFrame agree on "), F.col("comparison")).alias("test_name"),
        F.col("status").alias("test_status"),
        (F.col("only_left") + F.col("only_right") + F.col("null_mismatch") + F.when(F.col("status") == "FAIL", 1).otherwise(0)).cast("bigint").alias("failure_count"),
        F.format_string("left %d, right %d, max gap %s", F.col("left_rows"), F.col("right_rows"), F.col("max_gap").cast("string")).alias("detail"),
    ).unionByName(
        spark.table("sql_data_quality").select(
            "test_id", "test_name", "test_status", "failure_count", F.lit("").alias("detail")
        )
    )
    evidence = join_path(out_dir, "checks", "sql_parity")
    rows, passed = _gate("sql_parity", checks, evidence, None)
    return StageResult("sql_parity", rows, passed, {"checks": evidence})


def built_population_checks(bills: DataFrame, built: DataFrame, targets: DataFrame) -> list[DataFrame]:
    """S01, S02: every clean bill was built once, with a line for each component and one more for each duplicate."""
    expected = bills.count()
    repeats = targets.where(F.col("defect_type") == DUPLICATE_CONSUMPTION).count()
    return [
        quality.check_row_count(built.select("consumption_id").distinct(), "S01", "Number of built bills", expected),
        quality.check_row_count(built, "S02", "Number of built lines", expected * len(COMPONENTS) + repeats),
    ]


def detected_impact_check(ledger: DataFrame, recon: DataFrame) -> DataFrame:
    """R10: the variance found on each bill with a defect is the impact that was injected, at five places."""
    bills = recon.join(ledger.select("consumption_id"), "consumption_id", "left_semi").select("consumption_id", dp5(F.col("billing_variance_unrounded")).alias("detected"))
    # A bill reconciled twice would be compared twice.
    found = checked_join(ledger, bills, ["consumption_id"], "left", "one_to_one")
    same = F.col("detected") == F.col("injected_financial_impact")
    return row_rule_checks(found, [quality.RowRule("R10", "Detected variance equals the injected impact", same)])


def publish_control_test(tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> StageResult:
    """Inject known defects, write the built lines, ledger and detection score with their checks.

    S05 asks every injected impact to exceed one cent (a defect too small to
    leave review would test nothing); R06-R08 ask that every defect type is
    recovered with no false positive and no false negative.
    """
    from wattaudit.operators.scenarios import control_test_frames, score_detection

    priced = rating.priced_readings(tables.monthly_consumption, tables.icp_master, tables.price_schedule, rules)
    lines_path = join_path(out_dir, "control_billed_lines")

    def stored(built: DataFrame) -> DataFrame:
        write_table(built, lines_path, "billing_month")
        return built.sparkSession.read.schema(built.schema).parquet(lines_path)

    frames = control_test_frames(
        rating.expected_bills_from_priced(priced), rating.lines_from_priced(priced), tariffs.tariff_lookup(tables.price_schedule), rules, stored
    )
    ledger = frames["ledger"].persist(StorageLevel.MEMORY_AND_DISK)
    # The score and the check of the impacts read what was found on each bill several times.
    recon = frames["reconciliation"].select("consumption_id", "detected_issue_type", "billing_variance_unrounded").persist(StorageLevel.MEMORY_AND_DISK)
    score = score_detection(recon, frames["targets"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "billed_lines": lines_path,
            "defect_ledger": join_path(out_dir, "injected_exceptions"),
            "detection": join_path(out_dir, "detection_score"),
            "checks": join_path(out_dir, "checks", "control_test"),
        }
        write_table(ledger, outputs["defect_ledger"])
        write_table(score, outputs["detection"])
        built = frames["billed_lines"]
        targets = frames["targets"]
        checks = report(
            *built_population_checks(frames["bills"], built, targets),
            detected_impact_check(ledger, recon),
            quality.check_unique(targets, ["consumption_id"], "S04", "Each bill receives at most one defect"),
            quality.check_group_size(targets, ["defect_type"], rules.defects_per_type, "S03", "Defects per type as requested"),
            quality.check_unique(built, ["system_line_id"], "S07", "Billed line ids are unique"),
            row_rule_checks(built, [quality.not_null_rule("S06", "Billed charges present", ["system_charge_unrounded", "system_quantity", "system_delivery_price"])]),
            row_rule_checks(ledger, [quality.RowRule("S05", "Injected impact exceeds one cent", F.abs(F.col("injected_financial_impact")) > rules.variance_tolerance)]),
            row_rule_checks(
                score,
                [
                    quality.RowRule("R06", "Every injected bill classified correctly", F.col("correctly_classified") == F.col("injected_bills")),
                    quality.RowRule("R07", "No false positives", F.col("false_positives") == 0),
                    quality.RowRule("R08", "No false negatives", F.col("false_negatives") == 0),
                ],
            ),
        )
        rows, passed = _gate("control_test", checks, outputs["checks"], None)
        return StageResult("control_test", rows, passed, outputs)
    finally:
        ledger.unpersist()
        score.unpersist()
        recon.unpersist()


STAGES = ("tariffs", "inputs", "rating", "reconciliation", "reporting", "sql_parity")


def stage_runners(
    spark: SparkSession, tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES, input_blocking: set[str] | None = None
) -> dict[str, Callable[[], StageResult]]:
    """Every publishing stage by name, ready to run."""
    return {
        "tariffs": lambda: publish_tariff_checks(tables, out_dir, rules),
        "inputs": lambda: publish_input_checks(tables, out_dir, rules, input_blocking),
        "rating": lambda: publish_rating(tables, out_dir, rules),
        "reconciliation": lambda: publish_reconciliation(tables, out_dir, rules),
        "reporting": lambda: publish_reporting(tables, out_dir, rules),
        "sql_parity": lambda: publish_sql_parity(spark, tables, out_dir, rules),
        "control_test": lambda: publish_control_test(tables, out_dir, rules),
    }


def full_audit(
    spark: SparkSession,
    tables: BillingTables,
    out_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    input_blocking: set[str] | None = None,
) -> list[StageResult]:
    """Every stage in order, stopping after the first stage whose gate fails.

    ``input_blocking`` names the input checks that stop the run (all of them
    by default); a feed known to carry repairable faults can let the run go
    on to rating while the input report still records every failure.
    """
    runners = stage_runners(spark, tables, out_dir, rules, input_blocking)
    results = []
    for stage in STAGES:
        result = runners[stage]()
        results.append(result)
        if not result.published:
            break
    return results


def stage_report(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """The evidence of a run as one small DataFrame: one row per check of each stage run."""
    rows = [
        (r.stage, c["test_id"], c["test_name"], c["test_status"], int(c["failure_count"]), c.get("detail") or "", r.published)
        for r in results
        for c in r.checks
    ]
    return spark.createDataFrame(
        rows,
        "stage string, test_id string, test_name string, test_status string, failure_count bigint, detail string, stage_published boolean",
    )


def publish_stage(spark: SparkSession, stage: str, tables: BillingTables, out_dir: str, rules: AuditRules = DEFAULT_RULES) -> StageResult:
    """Run one stage by name: those of a full audit, or ``control_test``."""
    return stage_runners(spark, tables, out_dir, rules)[stage]()
