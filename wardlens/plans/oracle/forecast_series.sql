-- Finance rows on the month axis, January 2024 = 1.
SELECT hospital_id, year, month, ((year - 2024) * 12 + month)::INTEGER AS period,
  revenue, operational_cost, profit_margin
FROM financials
