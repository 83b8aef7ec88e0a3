-- Reference formulation of added_detectors, appended to billing_ctes.sql.
, line_facts AS (
    SELECT s.consumption_id, s.component_name,
           NOT coalesce(s.system_delivery_price = p.delivery_price, false) AS wrong_rate,
           l.consumption_id IS NOT NULL AND s.system_quantity <> coalesce(l.quantity, 0) AS wrong_quantity
    FROM sbd s
    LEFT JOIN prices p ON p.price_year = s.applied_price_year AND p.price_category_code = s.applied_price_category_code
                      AND p.component_name = s.component_name
    LEFT JOIN lines l ON l.consumption_id = s.consumption_id AND l.component_name = s.component_name
), bill_facts AS (
    SELECT consumption_id, bool_or(wrong_rate) AS wrong_rate, bool_or(wrong_quantity) AS wrong_quantity,
           count(DISTINCT component_name) FILTER (component_name IN ('Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak')) < 6 AS missing
    FROM line_facts GROUP BY consumption_id
), diagnosed AS (
    SELECT e.* EXCLUDE (detected_issue_type),
           CASE WHEN detected_issue_type <> 'NO_ISSUE' OR detected_issue_type IS NULL THEN detected_issue_type
                WHEN f.wrong_rate THEN 'WRONG_RATE' WHEN f.missing THEN 'MISSING_COMPONENT'
                WHEN f.wrong_quantity THEN 'WRONG_QUANTITY' ELSE 'NO_ISSUE' END AS detected_issue_type
    FROM exc e LEFT JOIN bill_facts f USING (consumption_id)
)
SELECT issue_id, consumption_id, icp_id, retailer_id, billing_month, price_category_code,
       expected_delivery_charge, system_billed_amount, billing_variance, variance_direction,
       detected_issue_type, priority,
       CASE detected_issue_type WHEN 'WRONG_RATE' THEN 'Correct the rate and rebill'
            WHEN 'MISSING_COMPONENT' THEN 'Bill the missing component'
            WHEN 'WRONG_QUANTITY' THEN 'Rebill with the current reading' ELSE recommended_action END AS recommended_action,
       issue_status
FROM diagnosed
