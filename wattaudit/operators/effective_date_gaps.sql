-- standalone: counts the rows in force on every single date, then joins equal dates to runs.
WITH days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT min(billing_period_start) AS lo, max(billing_period_end) AS hi FROM monthly_consumption)
), dated AS (
    SELECT 'price_schedule' AS table_name, price_category_code || '|' || component_name AS item, effective_from, effective_to FROM price_schedule
    UNION ALL SELECT 'retailer_billing_terms', retailer_id, effective_from, effective_to FROM retailer_billing_terms
), items AS (
    SELECT DISTINCT table_name, item FROM dated
    UNION SELECT 'retailer_billing_terms', retailer_id FROM retailer_master
), daily AS (
    SELECT i.table_name, i.item, d.day, count(w.item) AS rows_in_force
    FROM items i CROSS JOIN days d
    LEFT JOIN dated w ON w.table_name = i.table_name AND w.item = i.item AND d.day BETWEEN w.effective_from AND coalesce(w.effective_to, DATE '9999-01-01')
    GROUP BY ALL
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY table_name, item, rows_in_force ORDER BY day) AS INTEGER) AS run FROM daily
)
SELECT table_name, item, min(day) AS span_start, max(day) AS span_end, rows_in_force
FROM runs WHERE rows_in_force <> 1 GROUP BY table_name, item, rows_in_force, run
