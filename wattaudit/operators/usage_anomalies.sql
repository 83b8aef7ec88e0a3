-- Reference formulation of usage_anomalies, appended to billing_ctes.sql.
, levels AS (
    SELECT b.*, CAST(total_kwh AS DOUBLE) / (date_diff('day', billing_period_start, billing_period_end) + 1) AS daily_kwh
    FROM bills b WHERE billing_period_end >= billing_period_start
), judged AS (
    SELECT a.consumption_id, any_value(a.icp_id) AS icp_id, any_value(a.retailer_id) AS retailer_id, any_value(a.billing_month) AS billing_month,
           any_value(a.daily_kwh) AS daily_kwh, median(o.daily_kwh) AS normal_kwh, count(*) AS others, any_value(a.expected_delivery_charge) AS expected_delivery_charge
    FROM levels a JOIN levels o ON o.icp_id = a.icp_id AND o.consumption_id <> a.consumption_id GROUP BY a.consumption_id
)
SELECT consumption_id, icp_id, retailer_id, billing_month, CASE WHEN daily_kwh > 5 * normal_kwh THEN 'HIGH' ELSE 'LOW' END AS direction,
       daily_kwh, normal_kwh, daily_kwh / normal_kwh AS ratio, expected_delivery_charge
FROM judged WHERE others >= 3 AND normal_kwh > 0 AND (daily_kwh > 5 * normal_kwh OR daily_kwh < normal_kwh / 5)
