-- Reference formulation of stream_rate_usage, appended to billing_ctes.sql.
SELECT consumption_id, icp_id, retailer_id, price_category_code, region, billing_month,
       billing_period_start, billing_period_end, icp_days, price_year,
       expected_delivery_charge_unrounded, component_count, expected_delivery_charge
FROM bills
