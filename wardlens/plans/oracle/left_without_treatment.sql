-- Per site and UTC month of first arrival: closed visits (arrival at least 24 hours before the last
-- event) with no rooming, and with no treatment, stamped at or after the arrival.
WITH ev AS (
  SELECT * FROM flow_events WHERE visit_id IS NOT NULL AND ts IS NOT NULL
), arrivals AS (
  SELECT visit_id, MIN(ts) AS arrived, arg_min(hospital_id, ts) AS hospital_id
  FROM ev WHERE kind = 'arrived' GROUP BY visit_id
), closed AS (
  SELECT a.* FROM arrivals a WHERE a.arrived + INTERVAL 24 HOUR <= (SELECT MAX(ts) FROM ev)
)
SELECT c.hospital_id,
  year(c.arrived AT TIME ZONE 'UTC')::INT AS year, month(c.arrived AT TIME ZONE 'UTC')::INT AS month,
  COUNT(*)::BIGINT AS arrivals,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ev e WHERE e.visit_id = c.visit_id AND e.kind = 'roomed' AND e.ts >= c.arrived))::BIGINT AS not_roomed,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ev e WHERE e.visit_id = c.visit_id AND e.kind = 'treated' AND e.ts >= c.arrived))::BIGINT AS not_treated,
  100.0 * COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ev e WHERE e.visit_id = c.visit_id AND e.kind = 'treated' AND e.ts >= c.arrived)) / COUNT(*) AS not_treated_pct
FROM closed c GROUP BY ALL
