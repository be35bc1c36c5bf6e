-- Per site, whole minutes from first arrival to first discharge event of each visit.
WITH per_visit AS (
  SELECT visit_id,
    MIN(ts) FILTER (WHERE kind = 'arrived') AS arrived,
    arg_min(hospital_id, ts) FILTER (WHERE kind = 'arrived') AS hospital_id,
    MIN(ts) FILTER (WHERE kind = 'discharged') AS discharged
  FROM flow_events GROUP BY visit_id
), stays AS (
  SELECT hospital_id, floor((epoch_us(discharged) - epoch_us(arrived)) / 60000000.0)::BIGINT AS stay
  FROM per_visit
  WHERE arrived IS NOT NULL AND discharged IS NOT NULL AND discharged >= arrived
)
SELECT hospital_id, COUNT(*)::BIGINT AS stays,
  quantile_cont(stay, 0.5) AS median_stay_minutes,
  quantile_cont(stay, 0.9) AS p90_stay_minutes,
  quantile_cont(stay, 0.95) AS p95_stay_minutes,
  AVG(stay) AS mean_stay_minutes,
  MAX(stay)::BIGINT AS max_stay_minutes
FROM stays GROUP BY hospital_id
