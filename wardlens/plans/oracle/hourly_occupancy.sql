-- Per site and UTC hour: arrivals, departures, and visits present at the hour's end
-- (arrival < t <= leave, leave = discharge, or 24 hours after the arrival without one).
WITH per_visit AS (
  SELECT visit_id,
    MIN(ts) FILTER (WHERE kind = 'arrived') AS arrived,
    arg_min(hospital_id, ts) FILTER (WHERE kind = 'arrived' AND ts IS NOT NULL) AS hospital_id,
    MIN(ts) FILTER (WHERE kind = 'discharged') AS discharged
  FROM flow_events WHERE visit_id IS NOT NULL GROUP BY visit_id
), stays AS (
  SELECT hospital_id, arrived,
    CASE WHEN discharged >= arrived THEN discharged
         ELSE arrived + INTERVAL 24 HOUR END AS leave
  FROM per_visit WHERE arrived IS NOT NULL
), bounds AS (
  SELECT hospital_id, MIN(date_trunc('hour', arrived)) AS lo, MAX(date_trunc('hour', leave)) AS hi
  FROM stays GROUP BY hospital_id
), grid AS (
  SELECT hospital_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM bounds
)
SELECT g.hospital_id, g.hour_start,
  COUNT(*) FILTER (WHERE date_trunc('hour', s.arrived) = g.hour_start)::BIGINT AS arrivals,
  COUNT(*) FILTER (WHERE date_trunc('hour', s.leave) = g.hour_start)::BIGINT AS departures,
  COUNT(*) FILTER (WHERE s.arrived < g.hour_start + INTERVAL 1 HOUR AND s.leave >= g.hour_start + INTERVAL 1 HOUR)::BIGINT AS occupancy
FROM grid g LEFT JOIN stays s
  ON s.hospital_id IS NOT DISTINCT FROM g.hospital_id
  AND s.arrived < g.hour_start + INTERVAL 1 HOUR
  AND s.leave >= g.hour_start
GROUP BY g.hospital_id, g.hour_start
