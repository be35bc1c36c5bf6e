-- Six-month forecast per known site from its least-squares lines.
WITH x AS (
  SELECT hospital_id, (year - 2024) * 12 + month AS p, revenue, operational_cost FROM financials
), s AS (
  SELECT hospital_id, COUNT(*) AS n, SUM(p)::DOUBLE AS sx, SUM(p * p)::DOUBLE AS sxx, MAX(p) AS last_period,
    SUM(revenue)::DOUBLE AS sy_r, SUM(p * revenue)::DOUBLE AS sxy_r,
    SUM(operational_cost)::DOUBLE AS sy_c, SUM(p * operational_cost)::DOUBLE AS sxy_c
  FROM x GROUP BY hospital_id
), b AS (
  SELECT *, n * sxx - sx * sx AS den,
    (n * sxy_r - sx * sy_r) / NULLIF(n * sxx - sx * sx, 0) AS rs,
    (n * sxy_c - sx * sy_c) / NULLIF(n * sxx - sx * sx, 0) AS cs
  FROM s
), c AS (
  SELECT *, (sy_r - rs * sx) / n AS ri, (sy_c - cs * sx) / n AS ci FROM b
), f AS (
  SELECT c.*, step, last_period + step AS period,
    ri + rs * (last_period + step) AS rev, ci + cs * (last_period + step) AS cost
  FROM c, generate_series(1, 6) t(step)
)
SELECT h.hospital_name, f.hospital_id, step::INTEGER AS step,
  (2024 + ((period - 1) // 12))::INTEGER AS forecast_year,
  (((period - 1) % 12) + 1)::INTEGER AS forecast_month,
  ROUND(rev::DECIMAL(38, 12), 0)::DOUBLE AS forecast_revenue,
  ROUND(cost::DECIMAL(38, 12), 0)::DOUBLE AS forecast_operational_cost,
  ROUND(((rev - cost) / NULLIF(rev, 0))::DECIMAL(38, 12), 4)::DOUBLE AS forecast_profit_margin,
  CASE WHEN cs > rs THEN 'At Risk: costs growing faster than revenue'
       WHEN rev - cost < 0 THEN 'At Risk: forecast net loss' ELSE 'Healthy trend' END AS risk_flag,
  COALESCE(den = 0, TRUE) AS insufficient_history
FROM f JOIN hospital h ON f.hospital_id = h.hospital_id
