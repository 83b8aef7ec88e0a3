-- Reference formulation of retailer_issue_matrix, appended to billing_ctes.sql.
SELECT retailer_id, detected_issue_type, count(*) AS bill_count,
       count(*) FILTER (WHERE validation_status = 'REVIEW') AS review_count,
       CAST(round(sum(m), 2) AS DECIMAL(18,2)) AS net_material_variance,
       CAST(round(sum(abs(m)), 2) AS DECIMAL(18,2)) AS absolute_material_variance
FROM rec GROUP BY retailer_id, detected_issue_type
