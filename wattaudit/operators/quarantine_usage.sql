-- Reference formulation of quarantine_usage, appended to billing_ctes.sql.
, st AS (
    SELECT icp_id, count(*) > 1 AS conflicting, any_value(price_category_code) AS category
    FROM mst_rows GROUP BY icp_id
), flagged AS (
    SELECT c.consumption_id, c.icp_id, c.billing_month,
      [CASE WHEN NOT coalesce(c.billing_month = strftime(c.billing_period_start, '%Y-%m')
                AND c.consumption_id = c.icp_id || '-' || replace(c.billing_month, '-', ''), false) THEN 'BAD_KEYS' END,
       CASE WHEN st.conflicting THEN 'CONFLICTING_ICP' END,
       CASE WHEN NOT coalesce(c.icp_days = date_diff('day', c.billing_period_start, c.billing_period_end) + 1, false) THEN 'DAYS_MISMATCH' END,
       CASE WHEN coalesce(c.weekend_kwh < 0, false) OR coalesce(c.peak_kwh < 0, false) OR coalesce(c.shoulder_kwh < 0, false)
              OR coalesce(c.off_peak_kwh < 0, false) OR coalesce(c.super_off_peak_kwh < 0, false) THEN 'NEGATIVE_KWH' END,
       CASE WHEN c.weekend_kwh IS NULL OR c.peak_kwh IS NULL OR c.shoulder_kwh IS NULL OR c.off_peak_kwh IS NULL
              OR c.super_off_peak_kwh IS NULL THEN 'NULL_KWH' END,
       CASE WHEN NOT EXISTS (SELECT 1 FROM price_schedule p WHERE p.effective_from <= c.billing_period_start
              AND (p.effective_to IS NULL OR p.effective_to >= c.billing_period_end)) THEN 'PERIOD_NOT_COVERED' END,
       CASE WHEN NOT coalesce(coalesce(c.weekend_kwh, 0) + coalesce(c.peak_kwh, 0) + coalesce(c.shoulder_kwh, 0)
              + coalesce(c.off_peak_kwh, 0) + coalesce(c.super_off_peak_kwh, 0) = c.total_kwh, false) THEN 'TOTAL_MISMATCH' END,
       CASE WHEN st.conflicting = false AND st.category NOT IN (SELECT price_category_code FROM price_schedule)
              THEN 'UNKNOWN_CATEGORY' END,
       CASE WHEN st.icp_id IS NULL THEN 'UNKNOWN_ICP' END] AS r
    FROM cur c LEFT JOIN st ON st.icp_id = c.icp_id
)
SELECT consumption_id, icp_id, billing_month, len(list_filter(r, lambda x: x IS NOT NULL)) = 0 AS accepted,
       list_filter(r, lambda x: x IS NOT NULL) AS reasons
FROM flagged
