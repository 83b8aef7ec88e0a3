-- Reference formulation of stream_exception_alerts, appended to billing_ctes.sql.
SELECT consumption_id, icp_id, retailer_id, billing_month, price_category_code,
       expected_delivery_charge, system_billed_amount, billing_variance, variance_direction,
       detected_issue_type, priority, recommended_action, issue_status
FROM exc
