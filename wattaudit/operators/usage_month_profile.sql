-- Reference formulation of usage_month_profile, appended to billing_ctes.sql.
, feed AS (
    SELECT *, epoch_us(received_at) >= (date_diff('day', DATE '1970-01-01', billing_period_end) + 36) * CAST(86400000000 AS BIGINT) AS late
    FROM monthly_consumption
), per_bill AS (
    SELECT billing_month, consumption_id, count(DISTINCT received_at) AS receipts FROM feed GROUP BY billing_month, consumption_id
)
SELECT f.billing_month,
       count(*) AS feed_rows,
       count(DISTINCT f.consumption_id) AS distinct_bills,
       count(DISTINCT f.icp_id) AS distinct_icps,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_consumption) d WHERE d.billing_month = f.billing_month) AS repeated_rows,
       (SELECT count(*) FROM per_bill p WHERE p.billing_month = f.billing_month AND p.receipts > 1) AS corrected_bills,
       count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE weekend_kwh IS NULL OR peak_kwh IS NULL OR shoulder_kwh IS NULL OR off_peak_kwh IS NULL OR super_off_peak_kwh IS NULL) AS null_band_rows,
       (SELECT CAST(sum(total_kwh) AS DECIMAL(22,3)) FROM cur c WHERE c.billing_month = f.billing_month) AS current_total_kwh
FROM feed f GROUP BY f.billing_month
