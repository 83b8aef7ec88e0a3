-- Reference formulation of sql_expected_bills, appended to billing_ctes.sql.
, epj AS (
    SELECT q.consumption_id, q.icp_id, q.retailer_id, q.price_category_code, q.billing_month, p.price_year,
           CAST(CAST(q.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8)) AS charge
    FROM qty q
    JOIN mst m ON m.icp_id = q.icp_id
    JOIN prices p ON p.price_category_code = q.price_category_code AND p.component_name = q.component_name
     AND p.effective_from <= q.billing_period_start
     AND (p.effective_to IS NULL OR p.effective_to >= q.billing_period_end)
)
SELECT consumption_id, price_year, icp_id, retailer_id, price_category_code, billing_month,
       CAST(sum(charge) AS DECIMAL(22,8)) AS expected_delivery_charge_unrounded,
       count(*) AS component_count,
       CAST(round(sum(charge), 2) AS DECIMAL(18,2)) AS expected_delivery_charge
FROM epj GROUP BY consumption_id, price_year, icp_id, retailer_id, price_category_code, billing_month
