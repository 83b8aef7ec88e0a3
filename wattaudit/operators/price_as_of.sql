-- standalone: reference formulation of price_as_of.
WITH d AS (
    SELECT billing_period_start AS as_of_date FROM monthly_consumption
    UNION SELECT billing_period_end FROM monthly_consumption
    UNION SELECT unnest([DATE '2026-02-01', DATE '2026-03-31', DATE '2026-04-01', DATE '2026-05-01'])
), m AS (
    SELECT d.as_of_date, count(DISTINCT p.price_year) AS version_count, min(p.price_year) AS y
    FROM d LEFT JOIN price_schedule p
      ON p.effective_from <= d.as_of_date AND (p.effective_to IS NULL OR p.effective_to >= d.as_of_date)
    WHERE d.as_of_date IS NOT NULL
    GROUP BY d.as_of_date
)
SELECT as_of_date, version_count, CASE WHEN version_count = 1 THEN CAST(y AS INTEGER) END AS price_year,
       CASE WHEN version_count = 1 THEN 'OK' WHEN version_count = 0 THEN 'NONE' ELSE 'SEVERAL' END AS status
FROM m
