-- standalone: reference formulation of duplicate_icp_report.
WITH g AS (
    SELECT icp_id, count(*) AS row_count FROM icp_master GROUP BY icp_id HAVING count(*) > 1
), d AS (
    SELECT icp_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM icp_master) GROUP BY icp_id
), cols AS (
    SELECT icp_id, unnest([
        CASE WHEN count(DISTINCT coalesce(connection_end_date::VARCHAR, '<null>')) > 1 THEN 'connection_end_date' END,
        CASE WHEN count(DISTINCT coalesce(connection_group, '<null>')) > 1 THEN 'connection_group' END,
        CASE WHEN count(DISTINCT coalesce(connection_start_date::VARCHAR, '<null>')) > 1 THEN 'connection_start_date' END,
        CASE WHEN count(DISTINCT coalesce(control_type, '<null>')) > 1 THEN 'control_type' END,
        CASE WHEN count(DISTINCT coalesce(data_origin, '<null>')) > 1 THEN 'data_origin' END,
        CASE WHEN count(DISTINCT coalesce(price_category_code, '<null>')) > 1 THEN 'price_category_code' END,
        CASE WHEN count(DISTINCT coalesce(region, '<null>')) > 1 THEN 'region' END,
        CASE WHEN count(DISTINCT coalesce(retailer_id, '<null>')) > 1 THEN 'retailer_id' END,
        CASE WHEN count(DISTINCT coalesce(status, '<null>')) > 1 THEN 'status' END
    ]) AS c
    FROM icp_master GROUP BY icp_id
)
SELECT g.icp_id, g.row_count, d.distinct_rows, d.distinct_rows > 1 AS conflicting,
       coalesce((SELECT list_sort(list(c)) FROM cols WHERE cols.icp_id = g.icp_id AND c IS NOT NULL), []) AS conflicting_columns
FROM g JOIN d ON g.icp_id = d.icp_id
