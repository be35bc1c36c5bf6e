-- Least squares by moment sums per site; n counts every row, nulls drop out of each sum.
WITH x AS (
  SELECT hospital_id, (year - 2024) * 12 + month AS p, revenue, operational_cost FROM financials
), s AS (
  SELECT hospital_id, COUNT(*) AS n, SUM(p)::DOUBLE AS sx, SUM(p * p)::DOUBLE AS sxx, MAX(p) AS last_period,
    SUM(revenue)::DOUBLE AS sy_r, SUM(p * revenue)::DOUBLE AS sxy_r,
    SUM(operational_cost)::DOUBLE AS sy_c, SUM(p * operational_cost)::DOUBLE AS sxy_c
  FROM x GROUP BY hospital_id
), b AS (
  SELECT *, n * sxx - sx * sx AS den,
    (n * sxy_r - sx * sy_r) / NULLIF(n * sxx - sx * sx, 0) AS rev_slope,
    (n * sxy_c - sx * sy_c) / NULLIF(n * sxx - sx * sx, 0) AS cost_slope
  FROM s
)
SELECT hospital_id, n, last_period::INTEGER AS last_period,
  rev_slope, (sy_r - rev_slope * sx) / n AS rev_intercept,
  cost_slope, (sy_c - cost_slope * sx) / n AS cost_intercept,
  COALESCE(den = 0, TRUE) AS insufficient_history
FROM b
