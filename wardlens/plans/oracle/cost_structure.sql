-- Cost split per stored hospital name over matched finance rows.
SELECT h.hospital_name,
  CAST(ROUND(SUM(f.revenue), 0) AS DOUBLE) AS total_revenue,
  CAST(ROUND(SUM(f.operational_cost), 0) AS DOUBLE) AS total_operational_cost,
  CAST(ROUND(SUM(f.staffing_cost), 0) AS DOUBLE) AS total_staffing_cost,
  CAST(ROUND(SUM(f.emergency_department_cost), 0) AS DOUBLE) AS total_ed_cost,
  CAST(ROUND(SUM(f.icu_cost), 0) AS DOUBLE) AS total_icu_cost,
  CAST(ROUND(SUM(f.government_funding), 0) AS DOUBLE) AS total_government_funding,
  CAST(ROUND(SUM(f.equipment_investment), 0) AS DOUBLE) AS total_equipment,
  ROUND(AVG(f.profit_margin), 3) AS avg_profit_margin,
  ROUND(100.0 * SUM(f.staffing_cost) / NULLIF(SUM(f.operational_cost), 0), 1) AS staffing_pct_of_cost,
  ROUND(SUM(f.government_funding) / NULLIF(SUM(f.revenue), 0), 3) AS gov_dependency_ratio
FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
GROUP BY h.hospital_name
