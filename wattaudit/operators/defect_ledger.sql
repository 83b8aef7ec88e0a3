-- Reference formulation of defect_ledger, appended to billing_ctes.sql.
, elig AS (
    SELECT b.consumption_id, b.price_year FROM bills b JOIN rd USING (consumption_id)
    WHERE b.component_count = 6 AND rd.icp_days IS NOT NULL AND rd.weekend_kwh IS NOT NULL AND rd.peak_kwh IS NOT NULL
      AND rd.shoulder_kwh IS NOT NULL AND rd.off_peak_kwh IS NOT NULL AND rd.super_off_peak_kwh IS NOT NULL
), d1 AS (
    SELECT consumption_id, 'OLD_PRICE_APPLIED' AS defect_type, md5('OLD_PRICE_APPLIED:' || consumption_id) AS h
    FROM elig WHERE price_year = 2026 ORDER BY h, consumption_id LIMIT 10
), d2 AS (
    SELECT consumption_id, 'WRONG_PRICE_CATEGORY' AS defect_type, md5('WRONG_PRICE_CATEGORY:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1) ORDER BY h, consumption_id LIMIT 10
), d3 AS (
    SELECT consumption_id, 'INCORRECT_ICP_DAYS' AS defect_type, md5('INCORRECT_ICP_DAYS:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1 UNION ALL SELECT consumption_id FROM d2)
    ORDER BY h, consumption_id LIMIT 10
), d4 AS (
    SELECT consumption_id, 'DUPLICATE_CONSUMPTION' AS defect_type, md5('DUPLICATE_CONSUMPTION:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1 UNION ALL SELECT consumption_id FROM d2
                                           UNION ALL SELECT consumption_id FROM d3)
    ORDER BY h, consumption_id LIMIT 10
), d5 AS (
    SELECT consumption_id, 'CALCULATION_ERROR' AS defect_type, md5('CALCULATION_ERROR:' || consumption_id) AS h
    FROM elig WHERE consumption_id NOT IN (SELECT consumption_id FROM d1 UNION ALL SELECT consumption_id FROM d2
                                           UNION ALL SELECT consumption_id FROM d3 UNION ALL SELECT consumption_id FROM d4)
    ORDER BY h, consumption_id LIMIT 10
), alld AS (
    SELECT * FROM d1 UNION ALL SELECT * FROM d2 UNION ALL SELECT * FROM d3 UNION ALL SELECT * FROM d4 UNION ALL SELECT * FROM d5
)
, swapped AS (
    SELECT * FROM (VALUES ('URES', 'RSU'), ('RSU', 'URES'), ('RES', 'RSC'), ('RSC', 'RES')) t(code, swap)
), defective AS (
    SELECT a.consumption_id, a.defect_type,
           CASE a.defect_type
             WHEN 'OLD_PRICE_APPLIED' THEN (
                SELECT sum(CAST(CAST(l.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8)))
                FROM lines l LEFT JOIN prices p ON p.price_year = 2025 AND p.price_category_code = l.price_category_code
                 AND p.component_name = l.component_name
                WHERE l.consumption_id = a.consumption_id)
             WHEN 'WRONG_PRICE_CATEGORY' THEN (
                SELECT sum(CAST(CAST(l.quantity AS DECIMAL(38,3)) * p.delivery_price AS DECIMAL(22,8)))
                FROM lines l LEFT JOIN swapped s ON s.code = l.price_category_code
                LEFT JOIN prices p ON p.price_year = l.price_year AND p.price_category_code = s.swap
                 AND p.component_name = l.component_name
                WHERE l.consumption_id = a.consumption_id)
             WHEN 'INCORRECT_ICP_DAYS' THEN b.expected_delivery_charge_unrounded + (
                SELECT 2 * l.delivery_price FROM lines l
                WHERE l.consumption_id = a.consumption_id AND l.component_name = 'Fixed Daily Charge')
             WHEN 'DUPLICATE_CONSUMPTION' THEN b.expected_delivery_charge_unrounded + (
                SELECT CASE WHEN abs(max(l.charge) FILTER (l.component_name = 'Peak')) <= 0.01
                            THEN max(l.charge) FILTER (l.component_name = 'Fixed Daily Charge')
                            ELSE max(l.charge) FILTER (l.component_name = 'Peak') END
                FROM lines l WHERE l.consumption_id = a.consumption_id)
             ELSE b.expected_delivery_charge_unrounded + 5.25
           END AS billed,
           b.icp_id, b.retailer_id, b.billing_month, b.billing_period_start, b.expected_delivery_charge_unrounded
    FROM alld a JOIN bills b ON b.consumption_id = a.consumption_id
)
SELECT printf('INJ%03d', row_number() OVER (ORDER BY billing_period_start, icp_id, consumption_id)) AS exception_id,
       consumption_id, icp_id, retailer_id, billing_month, expected_delivery_charge_unrounded,
       CAST(billed AS DECIMAL(22,8)) AS system_billed_amount_unrounded,
       defect_type AS injected_exception_type,
       CAST(round(billed - expected_delivery_charge_unrounded, 5) AS DECIMAL(20,5)) AS injected_financial_impact
FROM defective
