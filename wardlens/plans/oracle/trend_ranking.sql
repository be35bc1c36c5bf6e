-- Rounded monthly trends per known site.
WITH x AS (
  SELECT hospital_id, (year - 2024) * 12 + month AS p, revenue, operational_cost FROM financials
), s AS (
  SELECT hospital_id, COUNT(*) AS n, SUM(p)::DOUBLE AS sx, SUM(p * p)::DOUBLE AS sxx,
    SUM(revenue)::DOUBLE AS sy_r, SUM(p * revenue)::DOUBLE AS sxy_r,
    SUM(operational_cost)::DOUBLE AS sy_c, SUM(p * operational_cost)::DOUBLE AS sxy_c
  FROM x GROUP BY hospital_id
), b AS (
  SELECT hospital_id,
    (n * sxy_r - sx * sy_r) / NULLIF(n * sxx - sx * sx, 0) AS rs,
    (n * sxy_c - sx * sy_c) / NULLIF(n * sxx - sx * sx, 0) AS cs
  FROM s
)
SELECT h.hospital_name, b.hospital_id,
  ROUND(rs::DECIMAL(38, 12), 0)::DOUBLE AS monthly_revenue_trend,
  ROUND(cs::DECIMAL(38, 12), 0)::DOUBLE AS monthly_cost_trend,
  CASE WHEN cs > rs THEN 'Yes' ELSE 'No' END AS cost_outpacing_revenue
FROM b JOIN hospital h ON b.hospital_id = h.hospital_id
