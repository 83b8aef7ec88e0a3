-- Reference formulation of classify_root_cause, appended to billing_ctes.sql.
SELECT consumption_id, duplicate_flag, old_price_flag, wrong_category_flag, incorrect_days_flag,
       calculation_error_flag, detected_issue_type
FROM cls
