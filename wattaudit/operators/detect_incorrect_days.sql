-- Reference formulation of detect_incorrect_days, appended to billing_ctes.sql.
SELECT consumption_id, count(*) AS flagged_lines,
       CAST(arg_min_null(CAST(system_quantity AS DECIMAL(13,3)) - icp_days, system_line_id) AS DECIMAL(13,3)) AS day_difference
FROM sbd_flags WHERE f_days GROUP BY consumption_id
