-- Six months after each site's own last period.
WITH l AS (SELECT hospital_id, MAX((year - 2024) * 12 + month) AS last_period FROM financials GROUP BY hospital_id)
SELECT hospital_id, step::INTEGER AS step, (last_period + step)::INTEGER AS period,
  (2024 + ((last_period + step - 1) // 12))::INTEGER AS forecast_year,
  (((last_period + step - 1) % 12) + 1)::INTEGER AS forecast_month
FROM l, generate_series(1, 6) t(step)
