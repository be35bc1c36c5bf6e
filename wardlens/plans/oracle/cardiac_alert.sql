-- High-acuity cardiac arrivals whose rooming has no counted treatment by rooming + 20 minutes.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
mx AS (SELECT max(ts) AS m FROM flow_events),
a AS (SELECT visit_id, hospital_id, severity FROM e WHERE kind = 'arrived' AND severity IN (3, 4)
      AND (contains(lower(note), 'chest pain') OR contains(lower(note), 'palpitations')
           OR contains(lower(note), 'cold sweats') OR contains(lower(note), 'shortness of breath'))),
r AS (SELECT visit_id, ts AS roomed_ts, ts + INTERVAL 20 MINUTE AS deadline_ts FROM e WHERE kind = 'roomed')
SELECT r.visit_id, a.hospital_id, a.severity, r.roomed_ts, r.deadline_ts FROM r JOIN a USING (visit_id), mx
WHERE r.deadline_ts + INTERVAL 1 HOUR <= m AND NOT EXISTS (
  SELECT 1 FROM e t WHERE t.kind = 'treated' AND t.visit_id = r.visit_id AND t.ts <= r.deadline_ts
    AND t.ingest_ts <= r.deadline_ts + INTERVAL 1 HOUR)
