-- Hourly share of roomings over 30 minutes door-to-room per site, final windows only.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
mx AS (SELECT max(ts) AS m FROM flow_events),
v AS (
  SELECT visit_id, arg_min(hospital_id, ts) FILTER (WHERE kind = 'arrived') AS hospital_id,
    MIN(ts) FILTER (WHERE kind = 'arrived') AS a, MIN(ts) FILTER (WHERE kind = 'roomed') AS r,
    arg_min(ingest_ts, ts) FILTER (WHERE kind = 'roomed') AS r_ingest
  FROM e GROUP BY visit_id
), w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, r AT TIME ZONE 'UTC') AS ws, (epoch_us(r) - epoch_us(a)) / 60000000.0 AS wait
  FROM v WHERE a IS NOT NULL AND r IS NOT NULL
)
SELECT hospital_id, ws AT TIME ZONE 'UTC' AS window_start, COUNT(*) AS roomed, COUNT(*) FILTER (WHERE wait > 30) AS breaches,
  100.0 * COUNT(*) FILTER (WHERE wait > 30) / COUNT(*) AS breach_pct
FROM w, mx
WHERE r_ingest <= (ws + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' AND (ws + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' <= m
GROUP BY hospital_id, ws
