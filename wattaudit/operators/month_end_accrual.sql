-- Reference formulation of month_end_accrual, appended to billing_ctes.sql.
, months AS (
    SELECT CAST(m AS DATE) AS first_day, last_day(CAST(m AS DATE)) AS last_day, strftime(m, '%Y-%m') AS month,
           CAST(CAST(m AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 7 DAY AS closes
    FROM (SELECT unnest(generate_series(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS m)
), live AS (
    SELECT m.icp_id, m.price_category_code, t.*, greatest(m.connection_start_date, t.first_day) AS live_from,
           least(coalesce(m.connection_end_date, t.last_day), t.last_day) AS live_to
    FROM mst m JOIN months t ON m.connection_start_date <= t.last_day AND coalesce(m.connection_end_date, t.last_day) >= t.first_day
), known AS (
    SELECT t.month, t.first_day, c.* FROM months t JOIN monthly_consumption c ON CAST(c.received_at AS TIMESTAMP) < t.closes
    QUALIFY row_number() OVER (PARTITION BY t.month, c.consumption_id ORDER BY c.received_at DESC) = 1
), read_now AS (
    SELECT k.month, k.icp_id, k.icp_days, k.weekend_kwh, k.peak_kwh, k.shoulder_kwh, k.off_peak_kwh, k.super_off_peak_kwh, k.billing_period_start AS starts,
           l.price_category_code, 'read' AS kind, k.consumption_id
    FROM known k JOIN live l ON l.month = k.month AND l.icp_id = k.icp_id WHERE k.billing_month = k.month
), unread AS (
    SELECT * FROM live l WHERE NOT EXISTS (SELECT 1 FROM read_now r WHERE r.month = l.month AND r.icp_id = l.icp_id)
), last_known AS (
    SELECT u.month, u.icp_id, u.live_from, date_diff('day', u.live_from, u.live_to) + 1 AS live_days, u.price_category_code,
           date_diff('day', k.billing_period_start, k.billing_period_end) + 1 AS days,
           k.weekend_kwh, k.peak_kwh, k.shoulder_kwh, k.off_peak_kwh, k.super_off_peak_kwh
    FROM unread u JOIN known k ON k.month = u.month AND k.icp_id = u.icp_id AND k.billing_period_start < u.first_day AND k.billing_period_end >= k.billing_period_start
    QUALIFY row_number() OVER (PARTITION BY u.month, u.icp_id ORDER BY k.billing_period_start DESC, k.consumption_id DESC) = 1
), priced AS (
    SELECT * FROM read_now
    UNION ALL
    -- Half-up in whole thousandths: (2 * kwh * live days * 1000 + days) div (2 * days).
    SELECT k.month, k.icp_id, k.live_days,
           sign(coalesce(weekend_kwh, 0)) * (CAST(2000 * abs(coalesce(weekend_kwh, 0)) * live_days + days AS HUGEINT) // (2 * days)) / 1000,
           sign(coalesce(peak_kwh, 0)) * (CAST(2000 * abs(coalesce(peak_kwh, 0)) * live_days + days AS HUGEINT) // (2 * days)) / 1000,
           sign(coalesce(shoulder_kwh, 0)) * (CAST(2000 * abs(coalesce(shoulder_kwh, 0)) * live_days + days AS HUGEINT) // (2 * days)) / 1000,
           sign(coalesce(off_peak_kwh, 0)) * (CAST(2000 * abs(coalesce(off_peak_kwh, 0)) * live_days + days AS HUGEINT) // (2 * days)) / 1000,
           sign(coalesce(super_off_peak_kwh, 0)) * (CAST(2000 * abs(coalesce(super_off_peak_kwh, 0)) * live_days + days AS HUGEINT) // (2 * days)) / 1000,
           live_from, price_category_code, 'estimated', icp_id
    FROM last_known k
), charged AS (
    SELECT r.month, r.icp_id, r.kind, r.consumption_id,
           CAST(round(sum(CAST(CAST(q.quantity AS DECIMAL(20,3)) * p.delivery_price AS DECIMAL(22,8))), 2) AS DECIMAL(18,2)) AS charge
    FROM priced r,
         LATERAL (VALUES ('Fixed Daily Charge', CAST(r.icp_days AS DECIMAL(20,3))), ('Weekend', CAST(r.weekend_kwh AS DECIMAL(20,3))), ('Peak', CAST(r.peak_kwh AS DECIMAL(20,3))),
                         ('Shoulder', CAST(r.shoulder_kwh AS DECIMAL(20,3))), ('Off Peak', CAST(r.off_peak_kwh AS DECIMAL(20,3))), ('Super Off Peak', CAST(r.super_off_peak_kwh AS DECIMAL(20,3)))) q(component_name, quantity)
    LEFT JOIN prices p ON p.price_year = CASE WHEN r.starts < DATE '2026-04-01' THEN 2025 ELSE 2026 END
                      AND p.price_category_code = r.price_category_code AND p.component_name = q.component_name
    GROUP BY ALL
), totals AS (
    SELECT month, count(DISTINCT icp_id) FILTER (kind = 'read') AS read_connections, sum(charge) FILTER (kind = 'read') AS read_revenue,
           count(DISTINCT icp_id) FILTER (kind = 'estimated') AS estimated_connections, sum(charge) FILTER (kind = 'estimated') AS estimated_revenue
    FROM charged GROUP BY month
), later AS (
    SELECT c.month, sum(b.expected_delivery_charge) AS later_revenue
    FROM charged c JOIN bills b ON b.icp_id = c.icp_id AND b.billing_month = c.month WHERE c.kind = 'estimated' GROUP BY c.month
)
SELECT m.month AS billing_month, coalesce(read_connections, 0) AS read_connections, CAST(coalesce(read_revenue, 0) AS DECIMAL(18,2)) AS read_revenue,
       coalesce(estimated_connections, 0) AS estimated_connections, CAST(coalesce(estimated_revenue, 0) AS DECIMAL(18,2)) AS estimated_revenue,
       (SELECT count(*) FROM unread u WHERE u.month = m.month) - coalesce(estimated_connections, 0) AS no_estimate_connections,
       CAST(coalesce(later_revenue, 0) AS DECIMAL(18,2)) AS later_revenue
FROM months m LEFT JOIN totals t ON t.month = m.month LEFT JOIN later l ON l.month = m.month
