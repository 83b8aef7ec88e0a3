"""Runnable jobs: each takes a session and a folder of Parquet billing tables.

These are the entry points a scheduler calls. Each job reads only the tables
it needs (Spark prunes the columns it does not use) and returns a lazy
DataFrame; jobs that publish write through :mod:`wattaudit.plans.publish`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattaudit.config import DEFAULT_RULES, AuditRules
from wattaudit.operators import (
    billed,
    corrections,
    dated_spans,
    explanations,
    master,
    rating,
    reconcile,
    reporting,
    revenue,
    table_diff,
    tariffs,
    usage,
    usage_levels,
)
from wattaudit.operators.detectors import DEFAULT_DETECTORS, Detector, reconcile_with_detectors
from wattaudit.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _rating_inputs(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return _t(spark, base_dir, "monthly_consumption", "icp_master", "price_schedule")


def _reconcile_inputs(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return _t(spark, base_dir, "monthly_consumption", "icp_master", "price_schedule", "system_billing_detail")


# Rating.


def rate_usage(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Expected bill per current reading (the flagship rating job)."""
    return rating.rate_usage(*_rating_inputs(spark, base_dir), rules)


def retailer_month_revenue(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Expected delivery revenue per retailer and billing month."""
    return rating.retailer_month_revenue(rating.rate_usage(*_rating_inputs(spark, base_dir), rules))


def expected_lines(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Six rated lines per current reading."""
    return rating.expected_lines(*_rating_inputs(spark, base_dir), rules)


def charge_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six billable quantities per current reading."""
    (consumption,) = _t(spark, base_dir, "monthly_consumption")
    return rating.charge_quantities(usage.current_readings(consumption))


def price_version(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Version by period start, coverage and change crossing per current reading."""
    consumption, prices = _t(spark, base_dir, "monthly_consumption", "price_schedule")
    return tariffs.price_version(usage.current_readings(consumption), prices, rules)


def effective_price_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines priced by the tariff row covering the whole period."""
    return rating.effective_price_join(*_rating_inputs(spark, base_dir))


def price_as_of(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Version in force on every period boundary date and on the boundary probes."""
    consumption, prices = _t(spark, base_dir, "monthly_consumption", "price_schedule")
    return tariffs.price_as_of(consumption, prices, rules)


def tariff_change_analysis(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Old against new tariff, component by component."""
    (prices,) = _t(spark, base_dir, "price_schedule")
    return tariffs.tariff_change_analysis(prices, rules)


# Billed side.


def billed_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed amount (unrounded and in cents) and line count per bill key, redelivered lines once."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.billed_totals(detail)


def detect_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills charging a component on two or more distinct lines."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.detect_duplicate_lines(detail)


def detect_old_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills with a line priced under a version other than the expected one."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.detect_old_price(detail)


def detect_wrong_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills with a line priced under a category other than the expected one."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.detect_wrong_category(detail)


def detect_incorrect_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills whose fixed daily charge was billed for the wrong number of days."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.detect_incorrect_days(detail)


def detect_calculation_error(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills with a stored charge more than the tolerance from quantity x price."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.detect_calculation_error(detail, rules)


def classify_root_cause(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Every billed bill's five detector flags and one root-cause label."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.classify_root_cause(detail, rules)


def billed_line_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills whose lines are not the six tariff components once each."""
    (detail,) = _t(spark, base_dir, "system_billing_detail")
    return billed.billed_line_completeness(detail)


# Reconciliation and triage.


def _recon(spark: SparkSession, base_dir: str, rules: AuditRules) -> DataFrame:
    return reconcile.reconciliation(*_reconcile_inputs(spark, base_dir), rules)


def reconcile_billing(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Expected against billed totals per bill: variance, direction, status and root cause."""
    return reconcile.reconcile_billing(*_reconcile_inputs(spark, base_dir), rules)


def exception_log(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The numbered, prioritised review queue with a remedy per cause."""
    return reconcile.exception_log_from(_recon(spark, base_dir, rules), rules)


def bill_presence_gaps(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Readings never billed and bills issued without any reading."""
    (icps,) = _t(spark, base_dir, "icp_master")
    return reconcile.bill_presence_gaps(_recon(spark, base_dir, rules), icps)


def _review_queue(spark: SparkSession, base_dir: str, rules: AuditRules) -> DataFrame:
    """Unnumbered review queue: the slices below do not need issue numbers."""
    return reconcile.review_queue(_recon(spark, base_dir, rules), rules)


# Reporting.


def monthly_kpis(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """KPIs per billing month and tariff version."""
    return reporting.monthly_kpis(_recon(spark, base_dir, rules), rules)


def retailer_kpis(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """KPIs per retailer."""
    return reporting.retailer_kpis(_recon(spark, base_dir, rules), rules)


def category_kpis(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """KPIs per price category."""
    return reporting.category_kpis(_recon(spark, base_dir, rules), rules)


def region_month_kpis(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """KPIs per network region and billing month."""
    return reporting.region_month_kpis(_recon(spark, base_dir, rules), rules)


def headline_kpis(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """KPIs over the whole population, as one row."""
    return reporting.headline_kpis(_recon(spark, base_dir, rules), rules)


def retailer_issue_matrix(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills, reviews and material variance per retailer and root cause."""
    return reporting.retailer_issue_matrix(_recon(spark, base_dir, rules), rules)


def icp_exception_summary(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per connection with reviews: months, variance, span and latest cause."""
    return reporting.icp_exception_summary(_recon(spark, base_dir, rules))


def issue_type_summary(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Reviews, net and absolute rounded variance per cause, plus a total row."""
    return reporting.issue_type_summary(_review_queue(spark, base_dir, rules))


def exception_breakdown(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The review queue by month, retailer, category, cause and priority."""
    return reporting.exception_breakdown(_review_queue(spark, base_dir, rules))


def exception_cube(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Review counts and variance for all grouping sets of four dimensions."""
    return reporting.exception_cube(_review_queue(spark, base_dir, rules))


def _impact(spark: SparkSession, base_dir: str, rules: AuditRules) -> DataFrame:
    consumption, icps, prices = _rating_inputs(spark, base_dir)
    bills = rating.expected_bills(consumption, icps, prices, rules)
    return reporting.impact_by_bill(bills, prices, rules)


def price_impact(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per post-change bill: charge at both versions and the price-only difference."""
    return reporting.price_impact(_impact(spark, base_dir, rules))


def price_impact_totals(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Price-only impact per billing month and overall."""
    return reporting.price_impact_totals(_impact(spark, base_dir, rules))


def retailer_price_impact(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Price-only impact per retailer and billing month."""
    return reporting.retailer_price_impact(_impact(spark, base_dir, rules))


def component_price_impact(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Price-only impact per category and component."""
    consumption, icps, prices = _rating_inputs(spark, base_dir)
    lines = rating.expected_lines(consumption, icps, prices, rules)
    return reporting.component_price_impact(lines, prices, rules)


# Walks between revenue figures, and corrections.


def _expected_bills(spark: SparkSession, base_dir: str, rules: AuditRules) -> DataFrame:
    return rating.expected_bills(*_rating_inputs(spark, base_dir), rules)


def revenue_bridge(spark: SparkSession, base_dir: str, out_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Each month's steps from expected to billed revenue, written with the check that they add up."""
    from wattaudit.plans.publish import publish_revenue_bridge
    from wattaudit.plans.workspace import fresh_folder

    return publish_revenue_bridge(_recon(spark, base_dir, rules), out_dir or fresh_folder(spark, "revenue-bridge"), rules)


def revenue_movement(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """What moved expected revenue from month to month: connections, prices and usage."""
    (prices,) = _t(spark, base_dir, "price_schedule")
    return revenue.revenue_movement(_expected_bills(spark, base_dir, rules), prices, rules)


def late_correction_impact(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """How late corrected readings changed each month's published revenue."""
    return revenue.late_correction_impact(*_rating_inputs(spark, base_dir), rules)


def prorated_bills(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills across the tariff change, priced by days on each side of it."""
    (prices,) = _t(spark, base_dir, "price_schedule")
    return revenue.prorated_bills(_expected_bills(spark, base_dir, rules), prices, rules)


def retailer_frequency_audit(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Retailers' billing frequencies that are no known value, with the bills affected."""
    retailers, terms = _t(spark, base_dir, "retailer_master", "retailer_billing_terms")
    return revenue.unknown_frequencies(retailers, terms, _expected_bills(spark, base_dir, rules))


def component_variance(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The variance of bills under review by component and by effect: quantity, price, calculation."""
    return corrections.component_variance(*_reconcile_inputs(spark, base_dir), rules)


def rebill_exceptions(spark: SparkSession, base_dir: str, out_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bills under review after correction; corrected lines and bills that stay open are written."""
    from wattaudit.plans.publish import publish_corrections
    from wattaudit.plans.workspace import fresh_folder

    prices, detail = _t(spark, base_dir, "price_schedule", "system_billing_detail")
    return publish_corrections(_recon(spark, base_dir, rules), detail, prices, out_dir or fresh_folder(spark, "corrections"), rules)


def added_detectors(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, detectors: tuple[Detector, ...] = DEFAULT_DETECTORS, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """The exception log diagnosed with added detectors beside the five built-in ones, written with counts per cause."""
    from wattaudit.plans.publish import publish_exception_log
    from wattaudit.plans.workspace import fresh_folder

    recon, remedies = reconcile_with_detectors(*_reconcile_inputs(spark, base_dir), detectors, rules)
    return publish_exception_log(recon, out_dir or fresh_folder(spark, "added-detectors"), remedies)


def variance_explanation(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The fewest corrections that explain each bill under review without a root cause."""
    return explanations.variance_explanation(*_reconcile_inputs(spark, base_dir), rules)


# Dates, levels and publications.


def effective_date_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a component has no price or several, or a retailer no billing terms or several."""
    return dated_spans.effective_date_gaps(*_t(spark, base_dir, "price_schedule", "retailer_master", "retailer_billing_terms", "monthly_consumption"))


def connection_day_audit(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2025, 6, 1), last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Days on which a connection was left unread or unbilled, or was read or billed twice."""
    return dated_spans.connection_day_audit(*_t(spark, base_dir, "icp_master", "monthly_consumption", "system_billing_detail"), first, last)


def usage_anomalies(spark: SparkSession, base_dir: str, factor: int = 5, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Readings far from the connection's normal daily usage, and the revenue that rests on them."""
    return usage_levels.usage_anomalies(_expected_bills(spark, base_dir, rules), factor)


def month_end_accrual(spark: SparkSession, base_dir: str, out_dir: str | None = None, closing_day: int = 8, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Revenue known and estimated when each month's books close; the estimated bills are written."""
    from wattaudit.plans.workspace import fresh_folder, join_path, write_table

    inputs = _rating_inputs(spark, base_dir)
    live, bills, estimated = usage_levels.month_end_estimates(*inputs, rules, closing_day)
    path = join_path(out_dir or fresh_folder(spark, "accrual"), "estimated_bills")
    write_table(estimated, path)
    return usage_levels.month_end_accrual(live, bills, spark.read.parquet(path), rating.rate_usage(*inputs, rules), rules)


def bill_publication_diff(
    spark: SparkSession, base_dir: str, earlier: str = "2026-04-01 00:00:00+00:00", later: str = "2026-06-01 00:00:00+00:00", rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Bills that differ between the publications of two times, each from the readings received before it."""
    consumption, icps, prices = _rating_inputs(spark, base_dir)
    published = [rating.rate_usage(consumption.where(F.col("received_at") < F.to_timestamp(F.lit(time))), icps, prices, rules) for time in (earlier, later)]
    return table_diff.bill_publication_diff(*published)


def connections_by_span(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Different connections per retailer and span of months, from written monthly summaries."""
    from wattaudit.operators.distinct_spans import connections_by_span as by_span
    from wattaudit.operators.distinct_spans import monthly_connections
    from wattaudit.plans.workspace import fresh_folder, join_path, write_table

    path = join_path(out_dir or fresh_folder(spark, "connections"), "monthly_connections")
    write_table(monthly_connections(*_t(spark, base_dir, "monthly_consumption", "icp_master")), path)
    return by_span(spark.read.parquet(path))


def master_dependencies(spark: SparkSession, base_dir: str, max_share: float = 0.01) -> DataFrame:
    """Which columns of the connection master determine which others, and how often the rules are broken."""
    from wattaudit.operators.dependencies import dependencies

    (icps,) = _t(spark, base_dir, "icp_master")
    return dependencies(icps, max_share)


# Usage feed and master profiling.


def usage_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills read more than once: redeliveries against corrected readings."""
    (consumption,) = _t(spark, base_dir, "monthly_consumption")
    return usage.usage_duplicates(consumption)


def usage_month_profile(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Feed volumes, repeats, corrections, lateness and current usage per month."""
    (consumption,) = _t(spark, base_dir, "monthly_consumption")
    return usage.usage_month_profile(consumption, rules)


def duplicate_icp_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connections on several master rows and the columns that disagree."""
    (icps,) = _t(spark, base_dir, "icp_master")
    return master.duplicate_icp_report(icps)


def category_mapping_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories mapped to more than one group and control type."""
    (icps,) = _t(spark, base_dir, "icp_master")
    return master.category_mapping_conflicts(icps)


# Coverage and quarantine.


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values that do not resolve, per relation."""
    from wattaudit.operators.coverage import orphan_references as orphans

    return orphans(*_t(spark, base_dir, "monthly_consumption", "icp_master", "retailer_master", "price_schedule", "system_billing_detail"))


def missing_usage_months(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Connection-months of live connections without any reading."""
    from wattaudit.operators.coverage import missing_usage_months as missing

    icps, consumption = _t(spark, base_dir, "icp_master", "monthly_consumption")
    return missing(icps, consumption, rules)


def quarantine_usage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current readings split into accepted and quarantined, with every rule broken; both are written to ``out_dir`` if given."""
    from wattaudit.operators.coverage import quarantine_usage as quarantine
    from wattaudit.plans.publish import publish_quarantine

    consumption, icps, prices = _rating_inputs(spark, base_dir)
    current = usage.current_readings(consumption)
    return publish_quarantine(current, icps, prices, out_dir) if out_dir else quarantine(current, icps, prices)


# Checks.


def validate_tariffs(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """T01-T07 over the tariff table."""
    from wattaudit.operators.quality import validate_tariffs as checks

    (prices,) = _t(spark, base_dir, "price_schedule")
    return checks(prices, rules)


def validate_inputs(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """I01-I15 over retailers, connections and usage."""
    from wattaudit.operators.quality import validate_inputs as checks

    retailers, icps, consumption, prices = _t(spark, base_dir, "retailer_master", "icp_master", "monthly_consumption", "price_schedule")
    return checks(retailers, icps, consumption, prices, rules)


# The SQL formulation.


def _sql_session(spark: SparkSession, base_dir: str, rules: AuditRules, with_results: bool) -> None:
    from wattaudit.plans import sql_views
    from wattaudit.sources.tables import load_tables

    tables = load_tables(spark, base_dir)
    sql_views.register_sources(spark, tables)
    if with_results:
        consumption, icps, prices, detail = (
            tables.monthly_consumption,
            tables.icp_master,
            tables.price_schedule,
            tables.system_billing_detail,
        )
        bills = rating.rate_usage(consumption, icps, prices, rules)
        recon = reconcile.reconcile_billing(consumption, icps, prices, detail, rules)
        sql_views.register_results(spark, bills, recon)


def sql_expected_bills(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bill totals from the SQL interval-join formulation."""
    _sql_session(spark, base_dir, rules, with_results=False)
    return spark.table("sql_expected_bills")


def sql_data_quality(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Q01-Q07 failure counts from the SQL view."""
    _sql_session(spark, base_dir, rules, with_results=False)
    return spark.table("sql_data_quality")


def reconcile_matched(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """SQL reconciliation of bills present on both sides."""
    _sql_session(spark, base_dir, rules, with_results=True)
    return spark.table("sql_reconciliation").drop("material_variance")


def sql_monthly_revenue(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """SQL revenue view per month and version over matched bills."""
    _sql_session(spark, base_dir, rules, with_results=True)
    return spark.table("sql_monthly_revenue")


def sql_retailer_revenue(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """SQL revenue view per retailer over matched bills."""
    _sql_session(spark, base_dir, rules, with_results=True)
    return spark.table("sql_retailer_revenue")


def sql_parity_check(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """SQL against DataFrame results, key by key, for bill totals and the reconciliation."""
    from wattaudit.plans import sql_views

    _sql_session(spark, base_dir, rules, with_results=True)
    return sql_views.parity_check(spark)


# Control test.


def _control_frames(spark: SparkSession, base_dir: str, rules: AuditRules) -> dict[str, DataFrame]:
    from wattaudit.operators.scenarios import control_test_frames

    consumption, icps, prices = _rating_inputs(spark, base_dir)
    priced = rating.priced_readings(consumption, icps, prices, rules)
    bills = rating.expected_bills_from_priced(priced)
    lines = rating.lines_from_priced(priced)
    return control_test_frames(bills, lines, tariffs.tariff_lookup(prices), rules)


def defect_targets(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Ten clean bills per defect type, drawn repeatably and without reuse."""
    from wattaudit.operators.scenarios import defect_targets as targets

    consumption, icps, prices = _rating_inputs(spark, base_dir)
    return targets(rating.expected_bills(consumption, icps, prices, rules), rules)


def defect_ledger(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The control test's truth table."""
    return _control_frames(spark, base_dir, rules)["ledger"]


def control_test(spark: SparkSession, base_dir: str, out_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Detection score per defect type after injecting known defects; built lines, ledger and checks are written beside it."""
    from wattaudit.plans.publish import publish_control_test
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.sources.tables import load_tables

    result = publish_control_test(load_tables(spark, base_dir), out_dir or fresh_folder(spark, "control-test"), rules)
    return spark.read.parquet(result.outputs["detection"])


# Interchange, incremental maintenance and publishing runs.


def csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each source table written as CSV and read back under its schema, with row counts."""
    from wattaudit.plans.workspace import fresh_folder, join_path
    from wattaudit.sources.csv_io import round_trip
    from wattaudit.sources.tables import SCHEMAS

    folder = out_dir or fresh_folder(spark, "csv-round-trip")
    parts = [round_trip(spark, name, read_table(spark, base_dir, name), join_path(folder, name)) for name in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.col("rows_written").cast("bigint"),
        F.col("rows_read").cast("bigint"),
        F.col("rows_matching").cast("bigint"),
    )


def usage_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current-usage table after merging the feed batch by batch."""
    from wattaudit.plans.incremental import usage_upsert_run
    from wattaudit.plans.workspace import fresh_folder

    (consumption,) = _t(spark, base_dir, "monthly_consumption")
    return usage_upsert_run(spark, consumption, state_dir or fresh_folder(spark, "usage-upsert"))


def reconcile_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The reconciliation kept current batch by batch, recomputing only touched bills."""
    from wattaudit.plans.incremental import reconcile_upsert_run
    from wattaudit.plans.workspace import fresh_folder

    consumption, icps, prices, detail = _reconcile_inputs(spark, base_dir)
    return reconcile_upsert_run(spark, consumption, detail, icps, prices, state_dir or fresh_folder(spark, "reconcile-upsert"), rules=rules)


def kpi_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The monthly, retailer and category KPI tables as they stand after each batch, kept by what the batch changed."""
    from wattaudit.plans import kept_reports
    from wattaudit.plans.incremental import reconcile_batches
    from wattaudit.plans.workspace import fresh_folder

    consumption, icps, prices, detail = _reconcile_inputs(spark, base_dir)
    folder = state_dir or fresh_folder(spark, "kpi-upsert")
    after = []
    for number, (readings, lines) in enumerate(reconcile_batches(consumption, detail), 1):
        version = kept_reports.merge_kpi_batch(spark, folder, number, readings, lines, icps, prices, rules)
        after.append(kept_reports.kpi_tables(spark, folder, version).select(F.lit(number).alias("batch"), "*"))
    return reduce(DataFrame.unionByName, after)


def issue_register(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Review issues with lasting numbers, opened, closed and reopened batch by batch."""
    from wattaudit.plans import kept_reports
    from wattaudit.plans.incremental import reconcile_batches
    from wattaudit.plans.workspace import fresh_folder

    consumption, icps, prices, detail = _reconcile_inputs(spark, base_dir)
    folder = state_dir or fresh_folder(spark, "issue-register")
    for number, (readings, lines) in enumerate(reconcile_batches(consumption, detail), 1):
        kept_reports.merge_issue_batch(spark, folder, number, readings, lines, icps, prices, rules)
    return kept_reports.issue_register(spark, folder)


def rerun_billing_month(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2026-04-01 00:00:00+00:00",
    month: str = "2026-02",
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish bills from readings received before ``cutoff``, then rerun only ``month`` on all readings."""
    from dataclasses import replace

    from wattaudit.plans.publish import publish_rating
    from wattaudit.plans.workspace import fresh_folder, join_path
    from wattaudit.plans.workspace import read_table as read_output
    from wattaudit.sources.tables import load_tables

    folder = out_dir or fresh_folder(spark, "rerun-month")
    tables = load_tables(spark, base_dir)
    prior = replace(tables, monthly_consumption=tables.monthly_consumption.where(F.col("received_at") < F.to_timestamp(F.lit(cutoff))))
    first = publish_rating(prior, folder, rules)
    if not first.published:
        raise RuntimeError(f"rating checks failed, nothing published: {first.failed}")
    rerun = publish_rating(tables, folder, rules, month=month)
    if not rerun.published:
        raise RuntimeError(f"rating checks for {month} failed, month not replaced: {rerun.failed}")
    schema = rating.rate_usage(tables.monthly_consumption.limit(0), tables.icp_master, tables.price_schedule, rules).schema
    return read_output(spark, join_path(folder, "expected_bills"), schema)


def full_audit_run(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    input_blocking: set[str] | None = None,
) -> DataFrame:
    """Every stage in order, stopping at the first failed gate; returns the evidence of the run."""
    from wattaudit.plans.publish import full_audit, stage_report
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.sources.tables import load_tables

    folder = out_dir or fresh_folder(spark, "full-audit")
    results = full_audit(spark, load_tables(spark, base_dir), folder, rules, input_blocking)
    return stage_report(spark, results)


def reporting_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Publish price impact and the KPI tables with their identity checks; returns the checks."""
    from wattaudit.plans.publish import publish_reporting, stage_report
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.sources.tables import load_tables

    result = publish_reporting(load_tables(spark, base_dir), out_dir or fresh_folder(spark, "reporting"), rules)
    return stage_report(spark, [result])


# Streams. Each drains everything available in the feed, then returns the maintained table.


def _feed_glob(base_dir: str, name: str) -> str:
    """A file-source path for one table file (the stream source watches a folder or a glob)."""
    from wattaudit.sources.tables import table_path

    return table_path(base_dir, name) + "*"


def stream_usage_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current-usage table kept from the streamed feed."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import feeds

    return feeds.stream_usage_upsert(spark, _feed_glob(base_dir, "monthly_consumption"), state_dir or fresh_folder(spark, "stream-usage"))


def stream_rate_usage(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Expected bills kept current as readings stream in."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import feeds

    icps, prices = _t(spark, base_dir, "icp_master", "price_schedule")
    return feeds.stream_rate_usage(
        spark, _feed_glob(base_dir, "monthly_consumption"), icps, prices, state_dir or fresh_folder(spark, "stream-rate"), rules=rules
    )


def stream_billed_totals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bill totals kept current as billed lines stream in."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import feeds

    return feeds.stream_billed_totals(spark, _feed_glob(base_dir, "system_billing_detail"), state_dir or fresh_folder(spark, "stream-billed"))


def stream_reconcile(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The reconciliation kept current as both feeds stream in."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import feeds

    icps, prices = _t(spark, base_dir, "icp_master", "price_schedule")
    return feeds.stream_reconcile(
        spark,
        _feed_glob(base_dir, "monthly_consumption"),
        _feed_glob(base_dir, "system_billing_detail"),
        icps,
        prices,
        state_dir or fresh_folder(spark, "stream-reconcile"),
        rules=rules,
    )


def stream_exception_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Open review alerts kept current as both feeds stream in."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import feeds

    icps, prices = _t(spark, base_dir, "icp_master", "price_schedule")
    return feeds.stream_reconcile(
        spark,
        _feed_glob(base_dir, "monthly_consumption"),
        _feed_glob(base_dir, "system_billing_detail"),
        icps,
        prices,
        state_dir or fresh_folder(spark, "stream-alerts"),
        rules=rules,
        with_alerts=True,
    )


def stream_month_usage_totals(spark: SparkSession, base_dir: str, state_dir: str | None = None, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Monthly on-time usage totals with a lateness allowance; late readings set aside."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import feeds

    return feeds.stream_month_usage_totals(
        spark, _feed_glob(base_dir, "monthly_consumption"), state_dir or fresh_folder(spark, "stream-months"), rules=rules
    )


def stream_delivery_sessions(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Deliveries of the streamed usage feed per retailer: when each came, its size and what it corrected."""
    from wattaudit.plans.workspace import fresh_folder
    from wattaudit.streaming import deliveries

    (icps,) = _t(spark, base_dir, "icp_master")
    return deliveries.stream_delivery_sessions(spark, _feed_glob(base_dir, "monthly_consumption"), icps, state_dir or fresh_folder(spark, "stream-deliveries"))


# Check reports as queries.


def rating_checks(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """B01-B11: the rating invariants over the rated lines and bills, one row per check."""
    from wattaudit.operators import master as master_ops
    from wattaudit.operators import quality
    from wattaudit.plans.publish import rating_frames
    from wattaudit.sources.tables import load_tables

    tables = load_tables(spark, base_dir)
    current, lines, bills = rating_frames(tables, rules)
    conflicts = master_ops.duplicate_icp_report(tables.icp_master).where(F.col("conflicting"))
    conflict_check = quality.row_rule_checks(conflicts, [quality.RowRule("B11", "Connections with conflicting master rows", F.lit(False))])
    return quality.validate_rating(current, lines, bills, rules).unionByName(quality.report(conflict_check))


def tariff_boundary_tests(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The boundary probe dates, the version each selects and whether it is the expected one."""
    (prices,) = _t(spark, base_dir, "price_schedule")
    return tariffs.boundary_checks(prices, rules)
