-- Each event once with its site's attributes.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
mx AS (SELECT max(ts) AS m FROM flow_events)
SELECT e.event_id, e.visit_id, e.hospital_id, e.kind, e.ts, e.severity,
  regexp_replace(h.hospital_name, '^\s+|\s+$', '', 'g') AS hospital_name, h.archetype, h.region, h.beds
FROM e LEFT JOIN hospital h ON h.hospital_id = e.hospital_id
