-- Reference formulation of component_price_impact, appended to billing_ctes.sql.
SELECT price_category_code, component_name, count(*) AS line_count,
       CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity,
       CAST(round(sum(c25), 2) AS DECIMAL(18,2)) AS charge_at_2025_rates,
       CAST(round(sum(c26), 2) AS DECIMAL(18,2)) AS charge_at_2026_rates,
       CAST(round(sum(c26) - sum(c25), 2) AS DECIMAL(18,2)) AS price_change_impact
FROM imp_lines WHERE has25 AND has26 GROUP BY price_category_code, component_name
