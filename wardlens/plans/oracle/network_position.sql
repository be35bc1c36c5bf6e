-- Whole-network totals over every finance row, one row even on empty input.
SELECT
  CAST(ROUND(SUM(revenue), 0) AS DOUBLE) AS total_revenue,
  CAST(ROUND(SUM(operational_cost), 0) AS DOUBLE) AS total_operational_cost,
  CAST(ROUND(SUM(revenue) - SUM(operational_cost), 0) AS DOUBLE) AS net_result,
  CAST(ROUND(SUM(government_funding), 0) AS DOUBLE) AS total_government_funding,
  CAST(ROUND(SUM(equipment_investment), 0) AS DOUBLE) AS total_equipment_investment,
  ROUND(AVG(profit_margin), 3) AS avg_profit_margin,
  ROUND(100.0 * SUM(staffing_cost) / NULLIF(SUM(operational_cost), 0), 1) AS staffing_pct_of_cost,
  ROUND(100.0 * SUM(emergency_department_cost) / NULLIF(SUM(operational_cost), 0), 1) AS ed_pct_of_cost,
  ROUND(100.0 * SUM(icu_cost) / NULLIF(SUM(operational_cost), 0), 1) AS icu_pct_of_cost
FROM financials
