-- Reference formulation of headline_kpis, appended to billing_ctes.sql.
SELECT count(*) AS bill_count,
       CAST(round(sum(total_kwh), 3) AS DECIMAL(18,3)) AS total_consumption_kwh,
       CAST(round(sum(expected_delivery_charge_unrounded), 2) AS DECIMAL(18,2)) AS expected_revenue,
       CAST(round(sum(system_billed_amount_unrounded), 2) AS DECIMAL(18,2)) AS system_billed_revenue,
       CAST(round(sum(m), 2) AS DECIMAL(18,2)) AS net_billing_variance,
       CAST(round(sum(am), 2) AS DECIMAL(18,2)) AS total_absolute_variance,
       CAST(round(sum(om), 2) AS DECIMAL(18,2)) AS overbilled_amount,
       CAST(round(sum(um), 2) AS DECIMAL(18,2)) AS underbilled_amount,
       count(*) FILTER (WHERE validation_status = 'REVIEW') AS exception_count,
       count(*) FILTER (WHERE validation_status = 'PASS') AS passed_bill_count,
       CAST(round(100.0 * count(*) FILTER (WHERE validation_status = 'PASS') / count(*), 2) AS DECIMAL(18,2)) AS billing_accuracy_rate_pct,
       CAST(round(100.0 * count(*) FILTER (WHERE validation_status = 'REVIEW') / count(*), 2) AS DECIMAL(18,2)) AS exception_rate_pct
FROM kpi_base
