-- standalone: reference formulation of category_mapping_conflicts.
SELECT price_category_code, count(*) AS pair_count, CAST(sum(n) AS BIGINT) AS row_count,
       list_sort(list(coalesce(connection_group, 'null') || '|' || coalesce(control_type, 'null'))) AS pairs
FROM (SELECT price_category_code, connection_group, control_type, count(*) AS n
      FROM icp_master GROUP BY price_category_code, connection_group, control_type)
GROUP BY price_category_code HAVING count(*) > 1
