-- Reference formulation of issue_type_summary, appended to billing_ctes.sql.
SELECT CASE WHEN GROUPING(detected_issue_type) = 1 THEN 'TOTAL' ELSE detected_issue_type END AS detected_issue_type,
       count(*) AS bill_count,
       CAST(sum(billing_variance) AS DECIMAL(18,2)) AS net_variance,
       CAST(sum(abs(billing_variance)) AS DECIMAL(18,2)) AS absolute_variance
FROM exc GROUP BY ROLLUP (detected_issue_type)
