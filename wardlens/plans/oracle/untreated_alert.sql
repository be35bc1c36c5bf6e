-- Acuity-4 roomings without a counted treatment by rooming + 45 minutes, due by the last event time.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
mx AS (SELECT max(ts) AS m FROM flow_events),
r AS (SELECT visit_id, hospital_id, patient_id, ts AS roomed_ts, ts + INTERVAL 45 MINUTE AS deadline_ts FROM e WHERE kind = 'roomed' AND severity = 4)
SELECT visit_id, hospital_id, patient_id, roomed_ts, deadline_ts FROM r, mx
WHERE deadline_ts + INTERVAL 1 HOUR <= m AND NOT EXISTS (
  SELECT 1 FROM e t WHERE t.kind = 'treated' AND t.visit_id = r.visit_id AND t.ts <= r.deadline_ts
    AND t.ingest_ts <= r.deadline_ts + INTERVAL 1 HOUR)
