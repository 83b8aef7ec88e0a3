-- standalone: reference formulation of orphan_references.
SELECT 'usage_icp' AS relation, icp_id AS key_value, count(*) AS rows FROM monthly_consumption c
WHERE icp_id IS NULL OR icp_id NOT IN (SELECT icp_id FROM icp_master WHERE icp_id IS NOT NULL) GROUP BY icp_id
UNION ALL
SELECT 'icp_retailer', retailer_id, count(*) FROM icp_master
WHERE retailer_id IS NULL OR retailer_id NOT IN (SELECT retailer_id FROM retailer_master WHERE retailer_id IS NOT NULL) GROUP BY retailer_id
UNION ALL
SELECT 'icp_category', price_category_code, count(*) FROM icp_master
WHERE price_category_code IS NULL OR price_category_code NOT IN (SELECT price_category_code FROM price_schedule WHERE price_category_code IS NOT NULL) GROUP BY price_category_code
UNION ALL
SELECT 'billed_reading', consumption_id, count(*) FROM system_billing_detail
WHERE consumption_id IS NULL OR consumption_id NOT IN (SELECT consumption_id FROM monthly_consumption WHERE consumption_id IS NOT NULL) GROUP BY consumption_id
