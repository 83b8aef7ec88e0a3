-- Reference formulation of detect_wrong_category, appended to billing_ctes.sql.
SELECT consumption_id, count(*) AS flagged_lines, list_sort(list(DISTINCT applied_price_category_code)) AS applied_categories
FROM sbd_flags WHERE f_cat GROUP BY consumption_id
