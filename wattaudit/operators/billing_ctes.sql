-- Shared definitions for the DuckDB reference queries, over the five billing
-- tables registered as views under their own names. Each reference query is
-- this prefix followed by its own body.
WITH
cur AS (
    SELECT * EXCLUDE (rn__) FROM (
        SELECT *, row_number() OVER (PARTITION BY consumption_id ORDER BY received_at DESC) AS rn__
        FROM monthly_consumption
    ) WHERE rn__ = 1
),
mst_rows AS (SELECT DISTINCT * FROM icp_master),
mst AS (
    SELECT * FROM mst_rows
    WHERE icp_id IN (SELECT icp_id FROM mst_rows GROUP BY icp_id HAVING count(*) = 1)
),
prices AS (SELECT DISTINCT * FROM price_schedule),
rd AS (
    SELECT c.consumption_id, c.icp_id, c.billing_month, c.billing_period_start, c.billing_period_end,
           c.icp_days, c.weekend_kwh, c.peak_kwh, c.shoulder_kwh, c.off_peak_kwh, c.super_off_peak_kwh,
           c.total_kwh, m.retailer_id, m.price_category_code, m.region,
           CASE WHEN c.billing_period_start < DATE '2026-04-01' THEN 2025 ELSE 2026 END AS price_year
    FROM cur c LEFT JOIN mst m ON c.icp_id = m.icp_id
),
qty AS (
    SELECT *, 'Fixed Daily Charge' AS component_name, CAST(icp_days AS DECIMAL(12,3)) AS quantity, 'connection days' AS quantity_unit FROM rd
    UNION ALL SELECT *, 'Weekend', weekend_kwh, 'kWh' FROM rd
    UNION ALL SELECT *, 'Peak', peak_kwh, 'kWh' FROM rd
    UNION ALL SELECT *, 'Shoulder', shoulder_kwh, 'kWh' FROM rd
    UNION ALL SELECT *, 'Off Peak', off_peak_kwh, 'kWh' FROM rd
    UNION ALL SELECT *, 'Super Off Peak', super_off_peak_kwh, 'kWh' FROM rd
),
lines AS (
    SELECT q.*, p.component_code, p.delivery_price, p.unit, p.effective_from, p.effective_to,
           CAST(CAST(q.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8)) AS charge
    FROM qty q LEFT JOIN prices p
      ON p.price_year = q.price_year AND p.price_category_code = q.price_category_code
     AND p.component_name = q.component_name
),
bills AS (
    SELECT consumption_id, icp_id, retailer_id, price_category_code, region, billing_month,
           billing_period_start, billing_period_end, icp_days, price_year, total_kwh,
           CAST(sum(charge) AS DECIMAL(22,8)) AS expected_delivery_charge_unrounded,
           count(delivery_price) AS component_count,
           CAST(round(sum(charge), 2) AS DECIMAL(18,2)) AS expected_delivery_charge
    FROM lines
    GROUP BY consumption_id, icp_id, retailer_id, price_category_code, region, billing_month,
             billing_period_start, billing_period_end, icp_days, price_year, total_kwh
),
sbd AS (SELECT DISTINCT * FROM system_billing_detail),
sbd_flags AS (
    SELECT *,
           applied_price_year IS DISTINCT FROM expected_price_year AS f_old,
           applied_price_category_code IS DISTINCT FROM expected_price_category_code AS f_cat,
           component_name = 'Fixed Daily Charge'
             AND CAST(system_quantity AS DECIMAL(20,3)) IS DISTINCT FROM CAST(icp_days AS DECIMAL(20,3)) AS f_days,
           CAST(system_charge_unrounded - CAST(system_quantity AS DECIMAL(38,3)) * system_delivery_price AS DECIMAL(23,8)) AS gap
    FROM sbd
),
dup_bills AS (
    SELECT DISTINCT consumption_id FROM sbd GROUP BY consumption_id, component_name HAVING count(*) > 1
),
bil AS (
    SELECT s.consumption_id,
           CAST(sum(system_charge_unrounded) AS DECIMAL(22,8)) AS system_billed_amount_unrounded,
           CAST(round(sum(system_charge_unrounded), 2) AS DECIMAL(18,2)) AS system_billed_amount,
           count(*) AS system_line_count,
           arg_min_null(icp_id, system_line_id) AS b_icp_id,
           arg_min_null(retailer_id, system_line_id) AS b_retailer_id,
           arg_min_null(billing_month, system_line_id) AS b_billing_month,
           arg_min_null(billing_period_start, system_line_id) AS b_billing_period_start,
           bool_or(f_old) AS old_price_flag,
           bool_or(f_cat) AS wrong_category_flag,
           bool_or(f_days) AS incorrect_days_flag,
           bool_or(coalesce(abs(gap) > 0.00001, false)) AS calculation_error_flag
    FROM sbd_flags s GROUP BY s.consumption_id
),
cls AS (
    SELECT b.*, d.consumption_id IS NOT NULL AS duplicate_flag,
           CASE WHEN calculation_error_flag THEN 'CALCULATION_ERROR'
                WHEN incorrect_days_flag THEN 'INCORRECT_ICP_DAYS'
                WHEN wrong_category_flag THEN 'WRONG_PRICE_CATEGORY'
                WHEN old_price_flag THEN 'OLD_PRICE_APPLIED'
                WHEN d.consumption_id IS NOT NULL THEN 'DUPLICATE_CONSUMPTION'
                ELSE 'NO_ISSUE' END AS detected_issue_type
    FROM bil b LEFT JOIN dup_bills d ON b.consumption_id = d.consumption_id
),
rec0 AS (
    SELECT coalesce(e.consumption_id, c.consumption_id) AS consumption_id,
           CASE WHEN e.consumption_id IS NOT NULL AND c.consumption_id IS NOT NULL THEN 'both'
                WHEN e.consumption_id IS NOT NULL THEN 'expected_only' ELSE 'billed_only' END AS presence,
           CASE WHEN e.consumption_id IS NOT NULL THEN e.icp_id ELSE c.b_icp_id END AS icp_id,
           CASE WHEN e.consumption_id IS NOT NULL THEN e.retailer_id ELSE c.b_retailer_id END AS retailer_id,
           e.price_category_code,
           CASE WHEN e.consumption_id IS NOT NULL THEN e.billing_month ELSE c.b_billing_month END AS billing_month,
           CASE WHEN e.consumption_id IS NOT NULL THEN e.billing_period_start ELSE c.b_billing_period_start END AS billing_period_start,
           e.price_year, e.expected_delivery_charge_unrounded, e.expected_delivery_charge,
           c.system_billed_amount_unrounded, c.system_billed_amount, c.system_line_count,
           CAST(c.system_billed_amount_unrounded - e.expected_delivery_charge_unrounded AS DECIMAL(23,8)) AS billing_variance_unrounded,
           c.detected_issue_type, e.total_kwh, e.region
    FROM bills e FULL OUTER JOIN cls c ON e.consumption_id = c.consumption_id
),
rec AS (
    SELECT *,
           CAST(round(billing_variance_unrounded, 2) AS DECIMAL(18,2)) AS billing_variance,
           CAST(round(abs(billing_variance_unrounded), 2) AS DECIMAL(18,2)) AS absolute_variance,
           CASE WHEN billing_variance_unrounded IS NULL THEN NULL
                WHEN billing_variance_unrounded > 0.01 THEN 'Overbilled'
                WHEN billing_variance_unrounded < -0.01 THEN 'Underbilled'
                ELSE 'No material variance' END AS variance_direction,
           CASE WHEN abs(billing_variance_unrounded) <= 0.01 THEN 'PASS' ELSE 'REVIEW' END AS validation_status,
           CASE WHEN abs(billing_variance_unrounded) > 0.01 THEN billing_variance_unrounded ELSE 0 END AS m
    FROM rec0
),
exc AS (
    SELECT *,
           CASE WHEN absolute_variance IS NULL THEN NULL WHEN absolute_variance <= 5 THEN 'Low'
                WHEN absolute_variance <= 20 THEN 'Medium' ELSE 'High' END AS priority,
           CASE detected_issue_type
                WHEN 'OLD_PRICE_APPLIED' THEN 'Correct price version and rebill affected record'
                WHEN 'WRONG_PRICE_CATEGORY' THEN 'Confirm ICP category, correct master data and rebill'
                WHEN 'INCORRECT_ICP_DAYS' THEN 'Correct billable day count and recalculate fixed charge'
                WHEN 'DUPLICATE_CONSUMPTION' THEN 'Remove duplicate component and rerun billing validation'
                WHEN 'CALCULATION_ERROR' THEN 'Investigate calculation routine and recalculate charge'
                END AS recommended_action,
           'Open - Review Required' AS issue_status,
           printf('ISS%03d', row_number() OVER (ORDER BY billing_period_start NULLS LAST, icp_id NULLS LAST, consumption_id NULLS LAST)) AS issue_id
    FROM rec WHERE validation_status = 'REVIEW'
),
kpi_base AS (
    SELECT *, abs(m) AS am, greatest(m, 0) AS om, greatest(-m, 0) AS um FROM rec
),
imp_prices AS (
    SELECT price_category_code, component_name,
           max(CASE WHEN price_year = 2025 THEN delivery_price END) AS p25,
           max(CASE WHEN price_year = 2026 THEN delivery_price END) AS p26,
           bool_or(price_year = 2025) AS has25, bool_or(price_year = 2026) AS has26
    FROM prices GROUP BY price_category_code, component_name
),
imp_lines AS (
    SELECT l.*, ip.p25, ip.p26, ip.has25, ip.has26,
           CAST(CAST(l.quantity AS DECIMAL(38,3)) * ip.p25 AS DECIMAL(22,8)) AS c25,
           CAST(CAST(l.quantity AS DECIMAL(38,3)) * ip.p26 AS DECIMAL(22,8)) AS c26
    FROM lines l LEFT JOIN imp_prices ip
      ON l.price_category_code = ip.price_category_code AND l.component_name = ip.component_name
    WHERE l.price_year = 2026
),
imp AS (
    SELECT consumption_id, icp_id, retailer_id, price_category_code, region, billing_month,
           sum(c25) AS old_total, sum(c26) AS new_total, sum(c26) - sum(c25) AS impact
    FROM imp_lines
    GROUP BY consumption_id, icp_id, retailer_id, price_category_code, region, billing_month
)
