-- Reference formulation of stream_usage_upsert, appended to billing_ctes.sql.
, versions AS (
    SELECT consumption_id, count(DISTINCT received_at) AS version_count, min(received_at) AS first_received_at
    FROM monthly_consumption GROUP BY consumption_id
)
SELECT c.consumption_id, c.icp_id, c.billing_month, c.billing_period_start, c.billing_period_end, c.icp_days,
       c.weekend_kwh, c.peak_kwh, c.shoulder_kwh, c.off_peak_kwh, c.super_off_peak_kwh, c.total_kwh, c.data_origin,
       c.received_at, v.version_count, v.first_received_at
FROM cur c JOIN versions v ON c.consumption_id = v.consumption_id
