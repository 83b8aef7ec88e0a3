-- Reference formulation of retailer_frequency_audit, appended to billing_ctes.sql.
, texts AS (
    SELECT retailer_id, billing_frequency, DATE '0001-01-01' AS f, DATE '9999-12-31' AS t FROM retailer_master
    UNION ALL SELECT retailer_id, billing_frequency, effective_from, coalesce(effective_to, DATE '9999-12-31') FROM retailer_billing_terms
), unknown AS (
    SELECT * FROM texts WHERE billing_frequency IS NULL OR lower(regexp_replace(billing_frequency, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) <> 'monthly'
), hits AS (
    SELECT DISTINCT u.retailer_id, u.billing_frequency, b.consumption_id, b.expected_delivery_charge_unrounded AS total
    FROM unknown u JOIN bills b ON b.retailer_id = u.retailer_id AND b.billing_period_start BETWEEN u.f AND u.t
)
SELECT u.retailer_id, u.billing_frequency, count(h.consumption_id) AS affected_bills, CAST(round(coalesce(sum(h.total), 0), 2) AS DECIMAL(18,2)) AS expected_revenue
FROM (SELECT DISTINCT retailer_id, billing_frequency FROM unknown) u
LEFT JOIN hits h ON h.retailer_id = u.retailer_id AND h.billing_frequency IS NOT DISTINCT FROM u.billing_frequency
GROUP BY u.retailer_id, u.billing_frequency
