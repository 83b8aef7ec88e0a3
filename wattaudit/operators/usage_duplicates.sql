-- standalone: reference formulation of usage_duplicates.
WITH g AS (
    SELECT consumption_id, count(*) AS row_count, count(DISTINCT received_at) AS distinct_readings,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           arg_min_null(total_kwh, received_at) AS total_kwh_first, arg_max_null(total_kwh, received_at) AS total_kwh_last
    FROM monthly_consumption GROUP BY consumption_id HAVING count(*) > 1
), d AS (
    SELECT consumption_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM monthly_consumption) GROUP BY consumption_id
)
SELECT g.consumption_id, g.row_count, g.distinct_readings, g.row_count - d.distinct_rows AS exact_repeats,
       g.distinct_readings > 1 AS corrected, g.first_received_at, g.last_received_at,
       g.total_kwh_first, g.total_kwh_last, CAST(g.total_kwh_last - g.total_kwh_first AS DECIMAL(13,3)) AS kwh_change
FROM g JOIN d ON g.consumption_id = d.consumption_id
