-- Reference formulation of sql_monthly_revenue, appended to billing_ctes.sql.
SELECT billing_month, price_year, count(*) AS bill_count,
       CAST(round(sum(expected_delivery_charge_unrounded), 2) AS DECIMAL(18,2)) AS expected_revenue,
       CAST(round(sum(system_billed_amount_unrounded), 2) AS DECIMAL(18,2)) AS system_billed_revenue,
       CAST(round(sum(m), 2) AS DECIMAL(18,2)) AS net_billing_variance,
       CAST(round(sum(abs(m)), 2) AS DECIMAL(18,2)) AS total_absolute_variance,
       count(*) FILTER (WHERE validation_status = 'REVIEW') AS exception_count,
       CAST(round(100.0 * count(*) FILTER (WHERE validation_status = 'PASS') / count(*), 2) AS DECIMAL(18,2)) AS billing_accuracy_rate_pct
FROM rec WHERE presence = 'both' GROUP BY billing_month, price_year
