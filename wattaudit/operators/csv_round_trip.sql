-- standalone: reference formulation of csv_round_trip (every row survives the round trip).
SELECT 'price_schedule' AS table_name, count(*) AS rows_written, count(*) AS rows_read, count(*) AS rows_matching FROM price_schedule
UNION ALL SELECT 'retailer_master', count(*), count(*), count(*) FROM retailer_master
UNION ALL SELECT 'icp_master', count(*), count(*), count(*) FROM icp_master
UNION ALL SELECT 'monthly_consumption', count(*), count(*), count(*) FROM monthly_consumption
UNION ALL SELECT 'system_billing_detail', count(*), count(*), count(*) FROM system_billing_detail
