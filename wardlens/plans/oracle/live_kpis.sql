-- Hourly event counts per site, events within lateness of their window end, final windows only.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
mx AS (SELECT max(ts) AS m FROM flow_events),
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') AS ws FROM e)
SELECT hospital_id, ws AT TIME ZONE 'UTC' AS window_start, (ws + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
  COUNT(*) FILTER (WHERE kind = 'arrived') AS arrived, COUNT(*) FILTER (WHERE kind = 'roomed') AS roomed,
  COUNT(*) FILTER (WHERE kind = 'treated') AS treated, COUNT(*) FILTER (WHERE kind = 'discharged') AS discharged
FROM w, mx
WHERE ingest_ts <= (ws + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' AND (ws + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' <= m
GROUP BY hospital_id, ws
