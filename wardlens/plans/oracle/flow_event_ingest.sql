-- One row per event, the copy first ingested.
SELECT event_id, visit_id, patient_id, hospital_id, kind, ts, severity, note, ingest_ts
FROM flow_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1
