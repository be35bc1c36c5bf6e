-- Network month by month: visits, acuity-4 visits, satisfaction, burnout and overtime.
WITH cur AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
), v AS (
  SELECT year(arrival_ts AT TIME ZONE 'UTC')::INT AS year, month(arrival_ts AT TIME ZONE 'UTC')::INT AS month,
    COUNT(*) AS visits, COUNT(*) FILTER (WHERE severity = 4) AS severe_visits,
    AVG(satisfaction) AS avg_satisfaction
  FROM cur GROUP BY ALL
), st AS (
  SELECT DISTINCT * FROM staffing
), s AS (
  SELECT year::INT AS year, month::INT AS month, AVG(burnout_index::DOUBLE) AS avg_burnout,
    AVG(CASE WHEN overtime_hours >= 0 THEN overtime_hours::DOUBLE END) AS avg_overtime
  FROM st GROUP BY ALL
)
SELECT COALESCE(v.year, s.year) AS year, COALESCE(v.month, s.month) AS month,
  COALESCE(v.visits, 0)::BIGINT AS visits, COALESCE(v.severe_visits, 0)::BIGINT AS severe_visits,
  v.avg_satisfaction, s.avg_burnout, s.avg_overtime
FROM v FULL OUTER JOIN s ON v.year = s.year AND v.month = s.month
