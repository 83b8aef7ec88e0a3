-- standalone: reference formulation of tariff_change_analysis.
WITH o AS (SELECT DISTINCT * FROM price_schedule WHERE price_year = 2025),
     n AS (SELECT DISTINCT * FROM price_schedule WHERE price_year = 2026)
SELECT coalesce(o.connection_group, n.connection_group) AS connection_group,
       coalesce(o.control_type, n.control_type) AS control_type,
       coalesce(o.price_category_code, n.price_category_code) AS price_category_code,
       coalesce(o.component_name, n.component_name) AS component_name,
       coalesce(o.component_code, n.component_code) AS component_code,
       coalesce(o.unit, n.unit) AS unit,
       o.delivery_price AS delivery_price_2025, n.delivery_price AS delivery_price_2026,
       CASE WHEN o.price_year IS NOT NULL AND n.price_year IS NOT NULL THEN 'Existing'
            WHEN n.price_year IS NOT NULL THEN 'New' ELSE 'Discontinued' END AS component_status,
       CAST(n.delivery_price - o.delivery_price AS DECIMAL(10,5)) AS price_change,
       CASE WHEN o.delivery_price IS NULL OR n.delivery_price IS NULL THEN NULL
            WHEN o.delivery_price = 0 AND n.delivery_price = 0 THEN CAST(0 AS DECIMAL(18,2))
            WHEN o.delivery_price = 0 THEN NULL
            ELSE CAST(round(CAST(n.delivery_price - o.delivery_price AS DECIMAL(38,10)) * 100 / o.delivery_price, 2) AS DECIMAL(18,2)) END AS price_change_pct
FROM o FULL OUTER JOIN n
  ON o.connection_group = n.connection_group AND o.control_type = n.control_type
 AND o.price_category_code = n.price_category_code AND o.component_name = n.component_name
 AND o.component_code = n.component_code AND o.unit = n.unit
