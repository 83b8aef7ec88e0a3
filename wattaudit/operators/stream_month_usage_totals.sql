-- standalone: reference formulation of stream_month_usage_totals.
WITH rows_ AS (
    SELECT DISTINCT *, epoch_us(received_at) >= (date_diff('day', DATE '1970-01-01', billing_period_end) + 36) * CAST(86400000000 AS BIGINT) AS late
    FROM monthly_consumption
), on_time AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY consumption_id ORDER BY received_at DESC) AS rn FROM rows_ WHERE NOT late
    ) WHERE rn = 1
), months AS (SELECT DISTINCT billing_month FROM monthly_consumption)
SELECT m.billing_month,
       (SELECT count(*) FROM on_time o WHERE o.billing_month = m.billing_month) AS on_time_bills,
       CAST(coalesce((SELECT sum(total_kwh) FROM on_time o WHERE o.billing_month = m.billing_month), 0) AS DECIMAL(22,3)) AS on_time_kwh,
       (SELECT count(*) FROM rows_ r WHERE r.late AND r.billing_month = m.billing_month) AS late_rows
FROM months m
