-- Reference formulation of sql_retailer_revenue, appended to billing_ctes.sql.
SELECT retailer_id, count(*) AS bill_count,
       CAST(round(sum(expected_delivery_charge_unrounded), 2) AS DECIMAL(18,2)) AS expected_revenue,
       CAST(round(sum(system_billed_amount_unrounded), 2) AS DECIMAL(18,2)) AS system_billed_revenue,
       count(*) FILTER (WHERE validation_status = 'REVIEW') AS exception_count,
       CAST(round(sum(abs(m)), 2) AS DECIMAL(18,2)) AS total_absolute_variance
FROM rec WHERE presence = 'both' GROUP BY retailer_id
