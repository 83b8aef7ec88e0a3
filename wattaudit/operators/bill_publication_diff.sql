-- Reference formulation of bill_publication_diff, appended to billing_ctes.sql.
, times AS (SELECT * FROM (VALUES ('earlier', TIMESTAMPTZ '2026-04-01 00:00:00+00'), ('later', TIMESTAMPTZ '2026-06-01 00:00:00+00')) t(side, published)),
known AS (
    SELECT t.side, c.* FROM times t JOIN monthly_consumption c ON CAST(c.received_at AS TIMESTAMPTZ) < t.published
    QUALIFY row_number() OVER (PARTITION BY t.side, c.consumption_id ORDER BY c.received_at DESC) = 1
), versioned AS (
    SELECT k.*, m.retailer_id, m.price_category_code, m.region, CASE WHEN k.billing_period_start < DATE '2026-04-01' THEN 2025 ELSE 2026 END AS price_year
    FROM known k LEFT JOIN mst m USING (icp_id)
), charged AS (
    SELECT v.side, v.consumption_id, sum(CAST(CAST(q.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8))) AS charge, count(p.delivery_price) AS components
    FROM versioned v,
         LATERAL (VALUES ('Fixed Daily Charge', CAST(v.icp_days AS DECIMAL(12,3))), ('Weekend', v.weekend_kwh), ('Peak', v.peak_kwh), ('Shoulder', v.shoulder_kwh),
                         ('Off Peak', v.off_peak_kwh), ('Super Off Peak', v.super_off_peak_kwh)) q(component_name, quantity)
    LEFT JOIN prices p ON p.price_year = v.price_year AND p.price_category_code = v.price_category_code AND p.component_name = q.component_name
    GROUP BY ALL
), published AS (
    SELECT v.side, v.consumption_id, v.billing_month, v.billing_period_end, v.billing_period_start, c.components AS component_count,
           CAST(round(c.charge, 2) AS DECIMAL(18,2)) AS expected_delivery_charge, c.charge AS expected_delivery_charge_unrounded,
           v.icp_days, v.icp_id, v.price_category_code, v.price_year, v.region, v.retailer_id
    FROM versioned v JOIN charged c USING (side, consumption_id)
), compared AS (
    SELECT coalesce(a.consumption_id, b.consumption_id) AS consumption_id,
           CASE WHEN a.consumption_id IS NULL THEN 'ADDED' WHEN b.consumption_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
           list_filter([
               CASE WHEN a.billing_month IS DISTINCT FROM b.billing_month THEN 'billing_month' END,
               CASE WHEN a.billing_period_end IS DISTINCT FROM b.billing_period_end THEN 'billing_period_end' END,
               CASE WHEN a.billing_period_start IS DISTINCT FROM b.billing_period_start THEN 'billing_period_start' END,
               CASE WHEN a.component_count IS DISTINCT FROM b.component_count THEN 'component_count' END,
               CASE WHEN a.expected_delivery_charge IS DISTINCT FROM b.expected_delivery_charge THEN 'expected_delivery_charge' END,
               CASE WHEN a.expected_delivery_charge_unrounded IS DISTINCT FROM b.expected_delivery_charge_unrounded THEN 'expected_delivery_charge_unrounded' END,
               CASE WHEN a.icp_days IS DISTINCT FROM b.icp_days THEN 'icp_days' END,
               CASE WHEN a.icp_id IS DISTINCT FROM b.icp_id THEN 'icp_id' END,
               CASE WHEN a.price_category_code IS DISTINCT FROM b.price_category_code THEN 'price_category_code' END,
               CASE WHEN a.price_year IS DISTINCT FROM b.price_year THEN 'price_year' END,
               CASE WHEN a.region IS DISTINCT FROM b.region THEN 'region' END,
               CASE WHEN a.retailer_id IS DISTINCT FROM b.retailer_id THEN 'retailer_id' END], lambda x: x IS NOT NULL) AS differing,
           a.expected_delivery_charge AS earlier_charge, b.expected_delivery_charge AS later_charge
    FROM (SELECT * FROM published WHERE side = 'earlier') a
    FULL JOIN (SELECT * FROM published WHERE side = 'later') b ON a.consumption_id = b.consumption_id
)
SELECT consumption_id, change_type, CASE WHEN change_type = 'CHANGED' THEN differing ELSE [] END AS changed_columns, earlier_charge, later_charge
FROM compared WHERE change_type <> 'CHANGED' OR len(differing) > 0
