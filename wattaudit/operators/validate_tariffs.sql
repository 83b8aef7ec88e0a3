-- standalone: reference formulation of validate_tariffs.
WITH
years AS (SELECT DISTINCT price_year FROM price_schedule),
cats AS (SELECT unnest(['URES', 'RES', 'RSU', 'RSC']) AS price_category_code),
comps AS (SELECT unnest(['Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak']) AS component_name),
yc AS (SELECT DISTINCT price_year, price_category_code FROM price_schedule),
ycc AS (SELECT DISTINCT price_year, price_category_code, component_name FROM price_schedule),
t AS (
    SELECT 'T01' AS test_id, 'Tariff row count' AS test_name, abs((SELECT count(*) FROM price_schedule) - 48) AS failure_count
    UNION ALL SELECT 'T02', 'Unique tariff keys',
        coalesce((SELECT sum(n - 1) FROM (SELECT count(*) n FROM price_schedule GROUP BY price_year, component_code)), 0)
      + coalesce((SELECT sum(n - 1) FROM (SELECT count(*) n FROM price_schedule GROUP BY price_year, price_category_code, component_name)), 0)
    UNION ALL SELECT 'T03', 'Categories of each version',
        (SELECT count(*) FROM years y, cats c WHERE NOT EXISTS (SELECT 1 FROM yc WHERE yc.price_year IS NOT DISTINCT FROM y.price_year AND yc.price_category_code = c.price_category_code))
      + (SELECT count(*) FROM yc WHERE price_category_code IS NULL OR price_category_code NOT IN ('URES', 'RES', 'RSU', 'RSC'))
    UNION ALL SELECT 'T04', 'Components of each category',
        (SELECT count(*) FROM yc, comps c WHERE NOT EXISTS (SELECT 1 FROM ycc WHERE ycc.price_year IS NOT DISTINCT FROM yc.price_year
              AND ycc.price_category_code IS NOT DISTINCT FROM yc.price_category_code AND ycc.component_name = c.component_name))
      + (SELECT count(*) FROM ycc WHERE component_name IS NULL OR component_name NOT IN ('Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak'))
    UNION ALL SELECT 'T05', 'Price elements add up to the delivery price',
        (SELECT count(*) FROM price_schedule WHERE NOT coalesce(abs(distribution_price + pass_through_recoverable_price + transmission_price - delivery_price) <= 0.000101, false))
    UNION ALL SELECT 'T06', 'Units match the component',
        (SELECT count(*) FROM price_schedule WHERE NOT coalesce(CASE WHEN component_name = 'Fixed Daily Charge' THEN unit = '$/con/day' ELSE unit = '$/kWh' END, false))
    UNION ALL SELECT 'T07', 'Version windows are as declared',
        (SELECT count(*) FROM price_schedule WHERE
            (price_year = 2025 AND NOT coalesce(effective_from = DATE '2025-04-01' AND effective_to = DATE '2026-03-31', false))
         OR (price_year = 2026 AND NOT coalesce(effective_from = DATE '2026-04-01' AND effective_to IS NULL, false)))
)
SELECT test_id, test_name, CASE WHEN failure_count = 0 THEN 'PASS' ELSE 'FAIL' END AS test_status, CAST(failure_count AS BIGINT) AS failure_count
FROM t
