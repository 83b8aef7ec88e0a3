-- standalone: reference formulation of tariff_boundary_tests.
WITH probes AS (
    SELECT * FROM (VALUES (DATE '2026-02-01', 2025), (DATE '2026-03-31', 2025), (DATE '2026-04-01', 2026), (DATE '2026-05-01', 2026)) t(test_date, expected_price_year)
), m AS (
    SELECT p.test_date, p.expected_price_year, count(DISTINCT s.price_year) AS versions, min(s.price_year) AS selected
    FROM probes p LEFT JOIN price_schedule s
      ON s.effective_from <= p.test_date AND (s.effective_to IS NULL OR s.effective_to >= p.test_date)
    GROUP BY p.test_date, p.expected_price_year
)
SELECT test_date, CAST(expected_price_year AS INTEGER) AS expected_price_year,
       CASE WHEN versions = 1 THEN CAST(selected AS INTEGER) END AS selected_price_year,
       versions = 1 AND selected = expected_price_year AS passed
FROM m
