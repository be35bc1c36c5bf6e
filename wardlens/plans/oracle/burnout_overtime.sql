-- Burnout and overtime per site, overall, winter and other months.
WITH s AS (SELECT DISTINCT * FROM staffing)
SELECT hospital_id,
  AVG(burnout_index::DOUBLE) AS avg_burnout,
  AVG(CASE WHEN overtime_hours >= 0 THEN overtime_hours::DOUBLE END) AS avg_overtime,
  AVG(burnout_index::DOUBLE) FILTER (WHERE month IN (12, 1, 2)) AS winter_burnout,
  AVG(burnout_index::DOUBLE) FILTER (WHERE month NOT IN (12, 1, 2)) AS other_burnout,
  AVG(CASE WHEN overtime_hours >= 0 THEN overtime_hours::DOUBLE END) FILTER (WHERE month IN (12, 1, 2)) AS winter_overtime,
  AVG(CASE WHEN overtime_hours >= 0 THEN overtime_hours::DOUBLE END) FILTER (WHERE month NOT IN (12, 1, 2)) AS other_overtime
FROM s GROUP BY hospital_id
