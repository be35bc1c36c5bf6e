-- Site-months with and without expansion projects.
SELECT expansion_projects_flag,
  COUNT(*) AS months,
  ROUND(AVG(profit_margin), 3) AS avg_profit_margin,
  ROUND(AVG(equipment_investment), 0) AS avg_equipment_spend
FROM financials
GROUP BY expansion_projects_flag
