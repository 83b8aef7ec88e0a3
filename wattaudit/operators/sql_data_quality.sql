-- Reference formulation of sql_data_quality, appended to billing_ctes.sql.
, covered AS (
    SELECT q.consumption_id, p.price_year, count(*) AS components
    FROM qty q JOIN mst m ON m.icp_id = q.icp_id
    JOIN prices p ON p.price_category_code = q.price_category_code AND p.component_name = q.component_name
     AND p.effective_from <= q.billing_period_start AND coalesce(p.effective_to, DATE '9999-12-31') >= q.billing_period_end
    GROUP BY q.consumption_id, p.price_year
), feed AS (
    SELECT count(DISTINCT consumption_id) FILTER (WHERE NOT once) AS q2,
           count(*) FILTER (WHERE icp_id IS NULL OR icp_id NOT IN (SELECT icp_id FROM icp_master WHERE icp_id IS NOT NULL)) AS q3,
           count(*) FILTER (WHERE least(weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh) < 0) AS q5,
           count(*) FILTER (WHERE abs(weekend_kwh + peak_kwh + shoulder_kwh + off_peak_kwh + super_off_peak_kwh - total_kwh) > 0.001) AS q6
    FROM (SELECT *, count(*) OVER (PARTITION BY consumption_id) = 1 AS once FROM monthly_consumption)
), connections AS (
    SELECT count(DISTINCT icp_id) FILTER (WHERE n > 1) AS q1,
           count(*) FILTER (WHERE retailer_id IS NULL OR retailer_id NOT IN (SELECT retailer_id FROM retailer_master WHERE retailer_id IS NOT NULL)) AS q4
    FROM (SELECT *, count(*) OVER (PARTITION BY icp_id) AS n FROM icp_master)
), checks AS (
    SELECT unnest([
        {'test_id': 'Q01', 'test_name': 'Connections on several master rows', 'failure_count': q1},
        {'test_id': 'Q02', 'test_name': 'Bills read several times', 'failure_count': q2},
        {'test_id': 'Q03', 'test_name': 'Readings of unknown connections', 'failure_count': q3},
        {'test_id': 'Q04', 'test_name': 'Connections of unknown retailers', 'failure_count': q4},
        {'test_id': 'Q05', 'test_name': 'Readings with a band below zero', 'failure_count': q5},
        {'test_id': 'Q06', 'test_name': 'Readings whose bands miss the total', 'failure_count': q6},
        {'test_id': 'Q07', 'test_name': 'Bills without all six prices', 'failure_count': (SELECT count(*) FROM covered WHERE components <> 6)}
    ], recursive := true)
    FROM feed, connections
)
SELECT test_id, test_name, failure_count, CASE failure_count WHEN 0 THEN 'PASS' ELSE 'FAIL' END AS test_status FROM checks
