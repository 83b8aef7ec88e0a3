-- Reference formulation of revenue_movement, appended to billing_ctes.sql.
, b AS (
    SELECT bills.*, CAST(billing_month || '-01' AS DATE) AS m FROM bills
    WHERE expected_delivery_charge_unrounded IS NOT NULL AND regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')
), now AS (
    SELECT m, sum(expected_delivery_charge_unrounded) AS revenue,
           coalesce(sum(expected_delivery_charge_unrounded) FILTER (WHERE NOT EXISTS (SELECT 1 FROM b p WHERE p.icp_id = b.icp_id AND p.m = b.m - INTERVAL 1 MONTH)), 0) AS gained
    FROM b GROUP BY m
), past AS (
    SELECT CAST(m + INTERVAL 1 MONTH AS DATE) AS m, sum(expected_delivery_charge_unrounded) AS previous,
           -coalesce(sum(expected_delivery_charge_unrounded) FILTER (WHERE NOT EXISTS (SELECT 1 FROM b n WHERE n.icp_id = b.icp_id AND n.m = b.m + INTERVAL 1 MONTH)), 0) AS lost
    FROM b GROUP BY b.m
), repriced AS (
    SELECT b.m, sum(imp.impact) AS price FROM b JOIN imp USING (consumption_id)
    WHERE EXISTS (SELECT 1 FROM b p WHERE p.icp_id = b.icp_id AND p.m = b.m - INTERVAL 1 MONTH AND p.price_year = 2025)
    GROUP BY b.m
), walk AS (
    SELECT m, coalesce(previous, 0) AS previous, revenue, gained, coalesce(lost, 0) AS lost, coalesce(price, 0) AS price
    FROM now LEFT JOIN past USING (m) LEFT JOIN repriced USING (m)
)
SELECT strftime(m, '%Y-%m') AS billing_month,
       CAST(round(previous, 2) AS DECIMAL(18,2)) AS previous_revenue,
       CAST(round(revenue, 2) AS DECIMAL(18,2)) AS revenue,
       CAST(round(gained, 2) AS DECIMAL(18,2)) AS new_connections,
       CAST(round(lost, 2) AS DECIMAL(18,2)) AS lost_connections,
       CAST(round(price, 2) AS DECIMAL(18,2)) AS price_effect,
       CAST(round(revenue - previous - gained - lost - price, 2) AS DECIMAL(18,2)) AS usage_effect
FROM walk
