-- Reference formulation of detect_calculation_error, appended to billing_ctes.sql.
SELECT consumption_id, count(*) AS flagged_lines,
       CAST(max(abs(gap)) AS DECIMAL(23,8)) AS max_gap, CAST(sum(gap) AS DECIMAL(23,8)) AS net_gap
FROM sbd_flags WHERE abs(gap) > 0.00001 GROUP BY consumption_id
