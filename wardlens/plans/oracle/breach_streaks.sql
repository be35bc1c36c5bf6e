-- Runs of consecutive UTC days per site with more than 20 % of measured waits over 30 minutes.
WITH cur AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
), daily AS (
  SELECT hospital_id, (arrival_ts AT TIME ZONE 'UTC')::DATE AS d,
    COUNT(*) AS measured, COUNT(*) FILTER (WHERE wait_time_minutes > 30) AS breached
  FROM cur WHERE wait_time_minutes >= 0
  GROUP BY ALL
), over_days AS (
  SELECT *, CASE WHEN lag(d) OVER (PARTITION BY hospital_id ORDER BY d) = d - 1 THEN 0 ELSE 1 END AS starts
  FROM daily WHERE 100.0 * breached > 20.0 * measured
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY hospital_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS run_no
  FROM over_days
)
SELECT hospital_id, MIN(d) AS start_date, MAX(d) AS end_date, COUNT(*)::INT AS days,
  SUM(measured)::BIGINT AS measured, SUM(breached)::BIGINT AS breached,
  100.0 * SUM(breached) / SUM(measured) AS breach_pct
FROM numbered GROUP BY hospital_id, run_no
