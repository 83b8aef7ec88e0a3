-- Reference formulation of rebill_exceptions, appended to billing_ctes.sql.
, kept AS (SELECT * FROM sbd QUALIFY row_number() OVER (PARTITION BY consumption_id, component_name ORDER BY system_line_id) = 1),
corrected AS (
    SELECT k.consumption_id, CAST(sum(CAST(CASE WHEN k.component_name = 'Fixed Daily Charge' THEN k.icp_days ELSE k.system_quantity END AS DECIMAL(20,3)) * p.delivery_price) AS DECIMAL(22,8)) AS amount
    FROM kept k LEFT JOIN prices p ON p.price_category_code = k.expected_price_category_code AND p.component_name = k.component_name
         AND p.price_year = CASE WHEN k.billing_period_start < DATE '2026-04-01' THEN 2025 ELSE 2026 END
    GROUP BY k.consumption_id
)
SELECT consumption_id, retailer_id, billing_month, detected_issue_type, expected_delivery_charge_unrounded, system_billed_amount_unrounded,
       amount AS corrected_amount_unrounded, amount - system_billed_amount_unrounded AS adjustment, amount - expected_delivery_charge_unrounded AS remaining_variance,
       CASE WHEN abs(amount - expected_delivery_charge_unrounded) <= 0.01 THEN 'PASS' ELSE 'REVIEW' END AS status_after
FROM rec LEFT JOIN corrected USING (consumption_id) WHERE validation_status = 'REVIEW' AND presence = 'both'
