-- Reference formulation of sql_parity_check, appended to billing_ctes.sql.
, epj AS (
    SELECT q.consumption_id, q.icp_id, q.retailer_id, q.price_category_code, q.billing_month, p.price_year,
           CAST(CAST(q.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8)) AS charge
    FROM qty q
    JOIN mst m ON m.icp_id = q.icp_id
    JOIN prices p ON p.price_category_code = q.price_category_code AND p.component_name = q.component_name
     AND p.effective_from <= q.billing_period_start
     AND (p.effective_to IS NULL OR p.effective_to >= q.billing_period_end)
), sqlb AS (
    SELECT consumption_id, CAST(sum(charge) AS DECIMAL(22,8)) AS m
    FROM epj GROUP BY consumption_id, price_year, icp_id, retailer_id, price_category_code, billing_month
), pairs AS (
    SELECT 'expected_bills' AS comparison, l.consumption_id AS lk, l.m AS lm, r.consumption_id AS rk, r.m AS rm
    FROM sqlb l FULL OUTER JOIN (SELECT consumption_id, expected_delivery_charge_unrounded AS m FROM bills) r
      ON l.consumption_id = r.consumption_id
    UNION ALL
    SELECT 'reconciliation', l.consumption_id, l.billing_variance_unrounded, r.consumption_id, r.billing_variance_unrounded
    FROM (SELECT * FROM rec WHERE presence = 'both') l FULL OUTER JOIN rec r ON l.consumption_id = r.consumption_id
), counted AS (
    SELECT comparison,
           count(lk) AS left_rows, count(rk) AS right_rows,
           count(*) FILTER (WHERE rk IS NULL) AS only_left,
           count(*) FILTER (WHERE lk IS NULL) AS only_right,
           count(*) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL AND (lm IS NULL) <> (rm IS NULL)) AS null_mismatch,
           CAST(coalesce(max(abs(lm - rm)) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL), 0) AS DECIMAL(23,8)) AS max_gap
    FROM pairs GROUP BY comparison
)
SELECT comparison, left_rows, right_rows, only_left, only_right, null_mismatch, max_gap,
       CASE WHEN only_left = 0 AND only_right = 0 AND null_mismatch = 0 AND max_gap <= 0.0000001 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counted
