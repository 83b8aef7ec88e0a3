-- Reference formulation of charge_quantities, appended to billing_ctes.sql.
SELECT consumption_id, component_name, icp_id, billing_month, billing_period_start,
       billing_period_end, icp_days, quantity, quantity_unit
FROM qty
