-- Distinct finance rows with a month; restated when another distinct row has the same site-month.
WITH d AS (SELECT DISTINCT * FROM financials WHERE month IS NOT NULL)
SELECT *, COUNT(*) OVER (PARTITION BY hospital_id, year, month) > 1 AS restated FROM d
