-- Reference formulation of detect_duplicate_lines, appended to billing_ctes.sql.
, per_comp AS (
    SELECT consumption_id, component_name, count(*) AS n FROM sbd GROUP BY consumption_id, component_name HAVING count(*) > 1
)
SELECT consumption_id, CAST(sum(n) AS BIGINT) AS flagged_lines, list_sort(list(component_name)) AS repeated_components
FROM per_comp GROUP BY consumption_id
