-- Reference formulation of bill_presence_gaps, appended to billing_ctes.sql.
SELECT consumption_id,
       CASE WHEN presence = 'expected_only' THEN 'unbilled' ELSE 'unread' END AS side,
       icp_id, retailer_id, billing_month,
       CASE WHEN presence = 'expected_only' THEN expected_delivery_charge_unrounded ELSE system_billed_amount_unrounded END AS amount,
       icp_id IN (SELECT icp_id FROM icp_master WHERE icp_id IS NOT NULL) AND icp_id IS NOT NULL AS icp_known
FROM rec WHERE presence <> 'both'
