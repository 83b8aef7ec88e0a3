-- Reference formulation of missing_usage_months, appended to billing_ctes.sql.
, months AS (
    SELECT strftime(m, '%Y-%m') AS billing_month, m AS month_start, last_day(m) AS month_end
    FROM range(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m)
)
SELECT s.icp_id, mo.billing_month, s.retailer_id
FROM mst s JOIN months mo
  ON CAST(mo.month_start AS DATE) <= coalesce(s.connection_end_date, DATE '9999-12-31')
 AND CAST(mo.month_end AS DATE) >= s.connection_start_date
WHERE NOT EXISTS (SELECT 1 FROM monthly_consumption c WHERE c.icp_id = s.icp_id AND c.billing_month = mo.billing_month)
