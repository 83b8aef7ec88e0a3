-- Reference formulation of reconcile_upsert, appended to billing_ctes.sql.
SELECT consumption_id, presence, icp_id, retailer_id, price_category_code, billing_month,
       billing_period_start, price_year, expected_delivery_charge_unrounded, expected_delivery_charge,
       system_billed_amount_unrounded, system_billed_amount, system_line_count, billing_variance_unrounded,
       billing_variance, absolute_variance, variance_direction, validation_status, detected_issue_type, total_kwh
FROM rec
