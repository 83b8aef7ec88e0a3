-- Reference formulation of billed_line_completeness, appended to billing_ctes.sql.
, six AS (SELECT unnest(['Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak']) AS component_name),
per_comp AS (SELECT consumption_id, component_name, count(*) AS n FROM sbd GROUP BY consumption_id, component_name),
per_bill AS (
    SELECT b.consumption_id, sum(n) AS line_count,
           list_sort(list(component_name) FILTER (WHERE n > 1)) AS repeated,
           list_sort(list(coalesce(component_name, 'null')) FILTER (WHERE component_name IS NULL OR component_name NOT IN ('Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak'))) AS unexpected
    FROM per_comp b GROUP BY b.consumption_id
),
missing AS (
    SELECT ids.consumption_id, list_sort(list(s.component_name)) AS missing
    FROM (SELECT DISTINCT consumption_id FROM sbd) ids, six s
    WHERE NOT EXISTS (SELECT 1 FROM per_comp p WHERE p.consumption_id = ids.consumption_id AND p.component_name = s.component_name)
    GROUP BY ids.consumption_id
)
SELECT p.consumption_id, CAST(p.line_count AS BIGINT) AS line_count,
       coalesce(m.missing, []) AS missing_components,
       coalesce(p.repeated, []) AS repeated_components,
       coalesce(p.unexpected, []) AS unexpected_components
FROM per_bill p LEFT JOIN missing m ON m.consumption_id = p.consumption_id
WHERE m.missing IS NOT NULL OR len(coalesce(p.repeated, [])) > 0 OR len(coalesce(p.unexpected, [])) > 0
