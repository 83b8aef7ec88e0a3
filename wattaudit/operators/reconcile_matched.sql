-- Reference formulation of reconcile_matched, appended to billing_ctes.sql.
SELECT consumption_id, retailer_id, billing_month, price_year, expected_delivery_charge_unrounded,
       system_billed_amount_unrounded, billing_variance_unrounded, billing_variance, absolute_variance,
       variance_direction, validation_status
FROM rec WHERE presence = 'both'
