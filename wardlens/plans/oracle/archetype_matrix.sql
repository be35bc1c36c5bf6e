-- Site, archetype and network levels over matched finance rows.
WITH r AS (
  SELECT COALESCE(h.archetype, 'Unknown') AS archetype, f.hospital_id, f.profit_margin, f.readmission_rate, f.revenue
  FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
)
SELECT 'site' AS level, archetype, hospital_id, COUNT(DISTINCT hospital_id) AS sites,
  AVG(profit_margin)::DOUBLE AS avg_profit_margin, AVG(readmission_rate)::DOUBLE AS avg_readmission,
  SUM(revenue)::DOUBLE AS total_revenue
FROM r GROUP BY archetype, hospital_id
UNION ALL
SELECT 'archetype', archetype, NULL, COUNT(DISTINCT hospital_id), AVG(profit_margin)::DOUBLE,
  AVG(readmission_rate)::DOUBLE, SUM(revenue)::DOUBLE
FROM r GROUP BY archetype
UNION ALL
SELECT 'network', NULL, NULL, COUNT(DISTINCT hospital_id), AVG(profit_margin)::DOUBLE,
  AVG(readmission_rate)::DOUBLE, SUM(revenue)::DOUBLE
FROM r
