-- standalone
-- Reference formulation of late_correction_impact: all readings are rated, then picked per bill.
WITH readings AS (
    SELECT DISTINCT *, received_at < CAST(billing_period_end + INTERVAL 36 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS on_time FROM monthly_consumption
), mst AS (
    SELECT * FROM (SELECT DISTINCT * FROM icp_master) WHERE icp_id IN (SELECT icp_id FROM (SELECT DISTINCT * FROM icp_master) GROUP BY icp_id HAVING count(*) = 1)
), rated AS (
    SELECT r.consumption_id, r.billing_month, r.received_at, r.on_time,
           coalesce(sum(CAST(CASE p.component_name WHEN 'Fixed Daily Charge' THEN r.icp_days WHEN 'Weekend' THEN r.weekend_kwh WHEN 'Peak' THEN r.peak_kwh
                WHEN 'Shoulder' THEN r.shoulder_kwh WHEN 'Off Peak' THEN r.off_peak_kwh WHEN 'Super Off Peak' THEN r.super_off_peak_kwh END AS DECIMAL(20,3)) * p.delivery_price), 0) AS total
    FROM readings r LEFT JOIN mst m ON m.icp_id = r.icp_id
    LEFT JOIN (SELECT DISTINCT * FROM price_schedule) p ON p.price_category_code = m.price_category_code
         AND p.price_year = CASE WHEN r.billing_period_start < DATE '2026-04-01' THEN 2025 ELSE 2026 END
    GROUP BY ALL
), published AS (SELECT * FROM rated WHERE on_time QUALIFY row_number() OVER (PARTITION BY consumption_id ORDER BY received_at DESC) = 1),
newest AS (SELECT * FROM rated QUALIFY row_number() OVER (PARTITION BY consumption_id ORDER BY received_at DESC) = 1)
SELECT p.billing_month, count(*) AS published_bills, count(*) FILTER (WHERE n.received_at <> p.received_at) AS corrected_bills,
       CAST(round(sum(p.total), 2) AS DECIMAL(18,2)) AS published_revenue,
       CAST(round(sum(n.total), 2) AS DECIMAL(18,2)) AS rerated_revenue,
       CAST(round(sum(n.total - p.total), 2) AS DECIMAL(18,2)) AS revenue_change,
       CAST(round(sum(abs(n.total - p.total)), 2) AS DECIMAL(18,2)) AS absolute_change
FROM published p JOIN newest n USING (consumption_id) GROUP BY p.billing_month
