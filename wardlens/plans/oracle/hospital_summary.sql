-- Per stored hospital name over matched finance rows.
SELECT h.hospital_name,
  CAST(ROUND(SUM(f.revenue), 0) AS DOUBLE) AS revenue,
  CAST(ROUND(SUM(f.operational_cost), 0) AS DOUBLE) AS operational_cost,
  CAST(ROUND(SUM(f.revenue) - SUM(f.operational_cost), 0) AS DOUBLE) AS net_result,
  ROUND(AVG(f.profit_margin), 3) AS avg_profit_margin,
  CAST(ROUND(SUM(f.government_funding), 0) AS DOUBLE) AS government_funding,
  CAST(ROUND(SUM(f.equipment_investment), 0) AS DOUBLE) AS equipment_investment
FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
GROUP BY h.hospital_name
