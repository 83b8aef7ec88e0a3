-- Reference formulation of detect_old_price, appended to billing_ctes.sql.
SELECT consumption_id, count(*) AS flagged_lines, list_sort(list(DISTINCT applied_price_year)) AS applied_years
FROM sbd_flags WHERE f_old GROUP BY consumption_id
