-- Reference formulation of defect_targets, appended to billing_ctes.sql.
, elig AS (
    SELECT b.consumption_id, b.price_year FROM bills b JOIN rd USING (consumption_id)
    WHERE b.component_count = 6 AND rd.icp_days IS NOT NULL AND rd.weekend_kwh IS NOT NULL AND rd.peak_kwh IS NOT NULL
      AND rd.shoulder_kwh IS NOT NULL AND rd.off_peak_kwh IS NOT NULL AND rd.super_off_peak_kwh IS NOT NULL
), d1 AS (
    SELECT consumption_id, 'OLD_PRICE_APPLIED' AS defect_type, md5('OLD_PRICE_APPLIED:' || consumption_id) AS h
    FROM elig WHERE price_year = 2026 ORDER BY h, consumption_id LIMIT 10
), d2 AS (
    SELECT consumption_id, 'WRONG_PRICE_CATEGORY' AS defect_type, md5('WRONG_PRICE_CATEGORY:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1) ORDER BY h, consumption_id LIMIT 10
), d3 AS (
    SELECT consumption_id, 'INCORRECT_ICP_DAYS' AS defect_type, md5('INCORRECT_ICP_DAYS:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1 UNION ALL SELECT consumption_id FROM d2)
    ORDER BY h, consumption_id LIMIT 10
), d4 AS (
    SELECT consumption_id, 'DUPLICATE_CONSUMPTION' AS defect_type, md5('DUPLICATE_CONSUMPTION:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1 UNION ALL SELECT consumption_id FROM d2
                                           UNION ALL SELECT consumption_id FROM d3)
    ORDER BY h, consumption_id LIMIT 10
), d5 AS (
    SELECT consumption_id, 'CALCULATION_ERROR' AS defect_type, md5('CALCULATION_ERROR:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1 UNION ALL SELECT consumption_id FROM d2
                                           UNION ALL SELECT consumption_id FROM d3 UNION ALL SELECT consumption_id FROM d4)
    ORDER BY h, consumption_id LIMIT 10
), alld AS (
    SELECT * FROM d1 UNION ALL SELECT * FROM d2 UNION ALL SELECT * FROM d3 UNION ALL SELECT * FROM d4 UNION ALL SELECT * FROM d5
)
SELECT consumption_id, defect_type, CAST(row_number() OVER (PARTITION BY defect_type ORDER BY h, consumption_id) AS INTEGER) AS draw_rank
FROM alld
