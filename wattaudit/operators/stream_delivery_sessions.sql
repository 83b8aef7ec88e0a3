-- Reference formulation of stream_delivery_sessions, appended to billing_ctes.sql.
, arrived AS (SELECT DISTINCT c.*, m.retailer_id FROM monthly_consumption c LEFT JOIN mst m USING (icp_id)),
marked AS (
    SELECT *, coalesce(received_at - lag(received_at) OVER (PARTITION BY retailer_id ORDER BY received_at) > INTERVAL 6 HOUR, true) AS opens,
           received_at > min(received_at) OVER (PARTITION BY consumption_id) AS corrects
    FROM arrived
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY retailer_id ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS delivery FROM marked
)
SELECT retailer_id, min(received_at) AS delivery_start, max(received_at) AS delivery_end, count(*) AS readings, count(DISTINCT consumption_id) AS bills,
       count(*) FILTER (corrects) AS correcting_readings, CAST(sum(total_kwh) AS DECIMAL(22,3)) AS total_kwh
FROM numbered GROUP BY retailer_id, delivery
