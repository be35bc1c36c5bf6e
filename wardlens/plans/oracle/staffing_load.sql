-- Latest submission per site-month, negative overtime removed.
SELECT hospital_id, year, month, burnout_index, CASE WHEN overtime_hours >= 0 THEN overtime_hours END AS overtime_hours,
  headcount, submitted_at
FROM staffing QUALIFY row_number() OVER (PARTITION BY hospital_id, year, month ORDER BY submitted_at DESC) = 1
