-- Reference formulation of price_impact_totals, appended to billing_ctes.sql.
SELECT CASE WHEN GROUPING(billing_month) = 0 THEN billing_month END AS billing_month,
       count(*) AS bill_count,
       CAST(round(sum(old_total), 2) AS DECIMAL(18,2)) AS charge_at_2025_rates,
       CAST(round(sum(new_total), 2) AS DECIMAL(18,2)) AS charge_at_2026_rates,
       CAST(round(sum(impact), 2) AS DECIMAL(18,2)) AS price_change_impact,
       CASE WHEN sum(old_total) <> 0 THEN CAST(round(sum(impact) * 100 / sum(old_total), 2) AS DECIMAL(18,2)) END AS price_change_impact_pct
FROM imp GROUP BY ROLLUP (billing_month)
