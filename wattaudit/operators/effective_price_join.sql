-- Reference formulation of effective_price_join, appended to billing_ctes.sql.
SELECT q.consumption_id, q.component_name, q.icp_id, q.retailer_id, q.price_category_code,
       q.billing_month, q.quantity, p.price_year, p.component_code, p.delivery_price,
       CAST(CAST(q.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8)) AS expected_charge_unrounded
FROM qty q
JOIN mst m ON m.icp_id = q.icp_id
JOIN prices p ON p.price_category_code = q.price_category_code AND p.component_name = q.component_name
 AND p.effective_from <= q.billing_period_start
 AND (p.effective_to IS NULL OR p.effective_to >= q.billing_period_end)
