-- Reference formulation of revenue_bridge, appended to billing_ctes.sql.
, amounts AS (
    SELECT *, coalesce(expected_delivery_charge_unrounded, 0) AS e, coalesce(system_billed_amount_unrounded, 0) AS b FROM rec
), steps AS (
    SELECT billing_month, 'EXPECTED' AS step, e AS amount FROM amounts WHERE expected_delivery_charge_unrounded IS NOT NULL
    UNION ALL SELECT billing_month, 'BILLED', b FROM amounts WHERE system_billed_amount_unrounded IS NOT NULL
    UNION ALL SELECT billing_month, 'UNBILLED', -e FROM amounts WHERE presence = 'expected_only'
    UNION ALL SELECT billing_month, 'UNREAD', b FROM amounts WHERE presence = 'billed_only'
    UNION ALL SELECT billing_month, 'UNPRICED', b FROM amounts WHERE presence = 'both' AND expected_delivery_charge_unrounded IS NULL
    UNION ALL SELECT billing_month, CASE WHEN validation_status = 'PASS' THEN 'IMMATERIAL' ELSE detected_issue_type END, b - e
              FROM amounts WHERE presence = 'both' AND expected_delivery_charge_unrounded IS NOT NULL
)
SELECT billing_month, step, count(*) AS bill_count, CAST(sum(amount) AS DECIMAL(22,8)) AS amount FROM steps GROUP BY billing_month, step
