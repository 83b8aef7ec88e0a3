-- Reference formulation of exception_cube, appended to billing_ctes.sql.
SELECT retailer_id, billing_month, price_category_code, detected_issue_type,
       CAST(GROUPING(retailer_id, billing_month, price_category_code, detected_issue_type) AS BIGINT) AS grouping_id,
       count(*) AS exception_count,
       CAST(sum(abs(billing_variance)) AS DECIMAL(18,2)) AS total_absolute_variance
FROM exc GROUP BY CUBE (retailer_id, billing_month, price_category_code, detected_issue_type)
