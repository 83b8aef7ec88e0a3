-- Reference formulation of connection_day_audit, appended to billing_ctes.sql: every connection on every day.
, days AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day),
read_days AS (
    SELECT icp_id, d.day, count(*) AS n FROM cur JOIN days d ON d.day BETWEEN billing_period_start AND billing_period_end GROUP BY ALL
), billed_days AS (
    SELECT icp_id, d.day, count(DISTINCT consumption_id) AS n
    FROM (SELECT DISTINCT icp_id, consumption_id, billing_period_start, billing_period_end FROM sbd)
    JOIN days d ON d.day BETWEEN billing_period_start AND billing_period_end GROUP BY ALL
), daily AS (
    SELECT m.icp_id, m.retailer_id, d.day, d.day BETWEEN m.connection_start_date AND coalesce(m.connection_end_date, DATE '9999-01-01') AS connected,
           coalesce(r.n, 0) AS readings, coalesce(b.n, 0) AS bills
    FROM mst m CROSS JOIN days d
    LEFT JOIN read_days r ON r.icp_id = m.icp_id AND r.day = d.day
    LEFT JOIN billed_days b ON b.icp_id = m.icp_id AND b.day = d.day
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY icp_id, connected, readings, bills ORDER BY day) AS INTEGER) AS run FROM daily
)
SELECT icp_id, min(day) AS span_start, any_value(retailer_id) AS retailer_id, max(day) AS span_end, CAST(count(*) AS INTEGER) AS days, connected, readings, bills
FROM runs WHERE NOT (readings = CAST(connected AS INTEGER) AND bills = CAST(connected AS INTEGER))
GROUP BY icp_id, connected, readings, bills, run
