"""Every job over an audit of six bills, against amounts worked out by hand (see tests/small_audit.py)."""

from __future__ import annotations

import pytest

from tests.small_audit import write_tables
from wattaudit.plans import jobs

OPEN = "Open - Review Required"
# Job, columns, and the rows they must hold, as text.
EXPECTED = {
    "retailer_month_revenue": (
        "retailer_id billing_month bill_count expected_revenue",
        {"RET1 2025-07 1 22.75", "RET1 2026-04 2 68.69", "RET2 2025-07 1 18.84", "RET2 2026-04 1 31.34"},
    ),
    "detect_wrong_category": ("consumption_id flagged_lines applied_categories", {"ICP3-202604 1 ['RSC']"}),
    "detect_incorrect_days": ("consumption_id flagged_lines day_difference", {"ICP3-202604 1 2.000"}),
    "billed_line_completeness": (
        "consumption_id line_count missing_components repeated_components",
        {"ICP1-202508 1 ['Off Peak', 'Peak', 'Shoulder', 'Super Off Peak', 'Weekend'] []", "ICP1-202604 7 [] ['Peak']"},
    ),
    "tariff_boundary_tests": (
        "test_date selected_price_year passed",
        {"2026-02-01 2025 True", "2026-03-31 2025 True", "2026-04-01 2026 True", "2026-05-01 2026 True"},
    ),
    # Numbered by period, then connection; a bill on one side only has no variance, priority or remedy.
    "exception_log": (
        "issue_id consumption_id billing_variance detected_issue_type priority issue_status",
        {
            f"ISS001 ICP3-202507 None None None {OPEN}",
            f"ISS002 ICP1-202508 None NO_ISSUE None {OPEN}",
            f"ISS003 ICP1-202604 1.73 DUPLICATE_CONSUMPTION Low {OPEN}",
            f"ISS004 ICP2-202604 -6.14 OLD_PRICE_APPLIED Medium {OPEN}",
            f"ISS005 ICP3-202604 1.51 INCORRECT_ICP_DAYS Low {OPEN}",
        },
    ),
    "bill_presence_gaps": ("consumption_id side amount icp_known", {"ICP1-202508 unread 18.84180000 True", "ICP3-202507 unbilled 18.84180000 True"}),
    "category_kpis": (
        "price_category_code bill_count expected_revenue net_billing_variance exception_count billing_accuracy_rate_pct",
        {"None 1 None 0.00 1 0.00", "URES 1 44.25 -6.14 1 0.00", "RES 4 97.38 3.24 3 25.00"},
    ),
    "region_month_kpis": (
        "region billing_month bill_count total_consumption_kwh net_billing_variance total_absolute_variance",
        {"North 2025-07 1 100.000 0.00 0.00", "None 2025-08 1 None 0.00 0.00", "North 2026-04 2 110.000 -4.41 7.87", "South 2025-07 1 0.000 0.00 0.00", "South 2026-04 1 50.000 1.51 1.51"},
    ),
    "headline_kpis": (
        "bill_count expected_revenue system_billed_revenue net_billing_variance total_absolute_variance overbilled_amount underbilled_amount billing_accuracy_rate_pct exception_rate_pct",
        {"6 141.63 138.73 -2.90 9.38 3.24 6.14 16.67 83.33"},
    ),
    "icp_exception_summary": (
        "icp_id review_bills review_months total_absolute_variance first_month last_issue_type",
        {"ICP1 2 2 1.73 2025-08 DUPLICATE_CONSUMPTION", "ICP2 1 1 6.14 2026-04 OLD_PRICE_APPLIED", "ICP3 2 2 1.51 2025-07 INCORRECT_ICP_DAYS"},
    ),
    "retailer_price_impact": (
        "retailer_id billing_month bill_count charge_at_2025_rates price_change_impact price_change_impact_pct",
        {"RET1 2026-04 2 57.91 10.79 18.63", "RET2 2026-04 1 26.04 5.30 20.36"},
    ),
    "usage_duplicates": (
        "consumption_id row_count distinct_readings exact_repeats corrected kwh_change",
        {"ICP1-202507 2 2 0 True 10.000", "ICP1-202604 2 1 1 False 0.000"},
    ),
    "usage_month_profile": (
        "billing_month feed_rows distinct_bills distinct_icps repeated_rows corrected_bills late_rows current_total_kwh",
        {"2025-07 3 2 2 0 1 1 100.000", "2026-04 4 3 3 1 0 0 160.000"},
    ),
    "category_mapping_conflicts": ("price_category_code", set()),
    "sql_expected_bills": (
        "consumption_id price_year expected_delivery_charge_unrounded component_count",
        {"ICP1-202507 2025 22.75480000 6", "ICP1-202604 2026 24.44110000 6", "ICP2-202604 2026 44.25100000 6", "ICP3-202507 2025 18.84180000 6", "ICP3-202604 2026 31.34150000 6"},
    ),
    # One bill has a correction, another one a repeated reading.
    "sql_data_quality": ("test_id failure_count", {"Q01 0", "Q02 2", "Q03 0", "Q04 0", "Q05 0", "Q06 0", "Q07 0"}),
    "reconcile_matched": (
        "consumption_id billing_variance variance_direction validation_status",
        {"ICP1-202507 0.00 No material variance PASS", "ICP1-202604 1.73 Overbilled REVIEW", "ICP2-202604 -6.14 Underbilled REVIEW", "ICP3-202604 1.51 Overbilled REVIEW"},
    ),
    "sql_monthly_revenue": (
        "billing_month price_year bill_count expected_revenue net_billing_variance exception_count billing_accuracy_rate_pct",
        {"2025-07 2025 1 22.75 0.00 0 100.00", "2026-04 2026 3 100.03 -2.90 3 0.00"},
    ),
    "sql_retailer_revenue": ("retailer_id bill_count system_billed_revenue total_absolute_variance", {"RET1 3 87.03 7.87", "RET2 1 32.86 1.51"}),
    "sql_parity_check": ("comparison only_left null_mismatch", {"expected_bills 0 0", "reconciliation 0 0"}),
    "csv_round_trip": (
        "table_name rows_written rows_read rows_matching",
        {"price_schedule 48 48 48", "retailer_master 2 2 2", "icp_master 3 3 3", "monthly_consumption 7 7 7", "system_billing_detail 27 27 27"},
    ),
    "stream_rate_usage": (
        "consumption_id expected_delivery_charge",
        {"ICP1-202507 22.75", "ICP1-202604 24.44", "ICP2-202604 44.25", "ICP3-202507 18.84", "ICP3-202604 31.34"},
    ),
    # The correction of July came over 35 days after the month.
    "stream_month_usage_totals": ("billing_month on_time_bills on_time_kwh late_rows", {"2025-07 2 90.000 1", "2026-04 3 160.000 0"}),
    "reconcile_upsert": (
        "consumption_id presence billing_variance",
        {"ICP1-202507 both 0.00", "ICP1-202508 billed_only None", "ICP1-202604 both 1.73", "ICP2-202604 both -6.14", "ICP3-202507 expected_only None", "ICP3-202604 both 1.51"},
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, str(tmp_path_factory.mktemp("small-audit")))


@pytest.mark.parametrize("name", EXPECTED)
def test_amounts_worked_out_by_hand(spark, tables, name):
    columns, rows = EXPECTED[name]
    got = [" ".join(map(str, r)) for r in getattr(jobs, name)(spark, tables).select(*columns.split()).collect()]
    assert set(got) == rows and len(got) == len(rows)


def test_a_reading_becomes_six_quantities(spark, tables):
    rows = jobs.charge_quantities(spark, tables).where("consumption_id = 'ICP2-202604'").collect()
    assert {(r.component_name, str(r.quantity), r.quantity_unit) for r in rows} == {
        ("Fixed Daily Charge", "30.000", "connection days"), ("Peak", "100.000", "kWh"),
        *((band, "0.000", "kWh") for band in ("Weekend", "Shoulder", "Off Peak", "Super Off Peak")),
    }
