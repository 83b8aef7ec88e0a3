-- Reference formulation of icp_exception_summary, appended to billing_ctes.sql.
SELECT icp_id,
       arg_max_null(retailer_id, billing_month || '|' || consumption_id) AS retailer_id,
       count(*) AS review_bills, count(DISTINCT billing_month) AS review_months,
       CAST(sum(absolute_variance) AS DECIMAL(18,2)) AS total_absolute_variance,
       min(billing_month) AS first_month, max(billing_month) AS last_month,
       arg_max_null(detected_issue_type, billing_month || '|' || consumption_id) AS last_issue_type
FROM rec WHERE validation_status = 'REVIEW' AND icp_id IS NOT NULL GROUP BY icp_id
