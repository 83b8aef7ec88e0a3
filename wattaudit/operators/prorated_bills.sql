-- Reference formulation of prorated_bills, appended to billing_ctes.sql. Rounding works on whole numbers, since a decimal quotient is inexact.
, crossing AS (
    SELECT *, date_diff('day', billing_period_start, DATE '2026-04-01') AS days_before, date_diff('day', DATE '2026-04-01', billing_period_end) + 1 AS days_after
    FROM bills WHERE billing_period_start < DATE '2026-04-01' AND billing_period_end >= DATE '2026-04-01'
), parts AS (
    SELECT l.consumption_id, CAST(sum(CAST(l.quantity AS DECIMAL(20,3)) * i.p25) * 100000000 AS HUGEINT) AS at_old, CAST(sum(CAST(l.quantity AS DECIMAL(20,3)) * i.p26) * 100000000 AS HUGEINT) AS at_new
    FROM lines l JOIN imp_prices i ON i.price_category_code = l.price_category_code AND i.component_name = l.component_name
    WHERE i.p25 IS NOT NULL AND i.p26 IS NOT NULL GROUP BY l.consumption_id
), sums AS (
    SELECT c.*, at_old * days_before AS a, at_new * days_after AS b, CAST(expected_delivery_charge_unrounded * 100000000 AS HUGEINT) * (days_before + days_after) AS s,
           CAST(days_before + days_after AS HUGEINT) * 1000000 AS d
    FROM crossing c LEFT JOIN parts p USING (consumption_id)
)
SELECT consumption_id, icp_id, retailer_id, price_category_code, billing_month, billing_period_start, billing_period_end, days_before, days_after,
       CAST(sign(a) * ((2 * abs(a) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS charge_before,
       CAST(sign(b) * ((2 * abs(b) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS charge_after,
       CAST(sign(a + b) * ((2 * abs(a + b) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS prorated_charge,
       expected_delivery_charge AS start_date_charge,
       CAST(sign(a + b - s) * ((2 * abs(a + b - s) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS difference
FROM sums
