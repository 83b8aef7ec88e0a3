-- Reference formulation of retailer_month_revenue, appended to billing_ctes.sql.
SELECT retailer_id, billing_month, count(*) AS bill_count,
       count(expected_delivery_charge_unrounded) AS priced_bill_count,
       CAST(round(sum(expected_delivery_charge_unrounded), 2) AS DECIMAL(18,2)) AS expected_revenue
FROM bills GROUP BY retailer_id, billing_month
