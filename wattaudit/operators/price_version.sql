-- Reference formulation of price_version, appended to billing_ctes.sql.
SELECT r.consumption_id, r.billing_period_start, r.billing_period_end, r.price_year,
       EXISTS (SELECT 1 FROM prices p WHERE p.price_year = r.price_year
               AND p.effective_from <= r.billing_period_start
               AND (p.effective_to IS NULL OR p.effective_to >= r.billing_period_end)) AS period_covered,
       r.billing_period_start < DATE '2026-04-01' AND r.billing_period_end >= DATE '2026-04-01' AS crosses_change
FROM rd r
