-- Per visit with arrival and rooming: door-to-room and room-to-treatment minutes.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
mx AS (SELECT max(ts) AS m FROM flow_events),
v AS (
  SELECT visit_id, MIN(ts) FILTER (WHERE kind = 'arrived') AS a, MIN(ts) FILTER (WHERE kind = 'roomed') AS r,
    MIN(ts) FILTER (WHERE kind = 'treated') AS t,
    arg_min(hospital_id, ts) FILTER (WHERE kind = 'arrived') AS hospital_id
  FROM e GROUP BY visit_id
)
SELECT visit_id, hospital_id, a AS arrived_ts, (epoch_us(r) - epoch_us(a)) / 60000000.0 AS door_to_room_minutes,
  (epoch_us(t) - epoch_us(r)) / 60000000.0 AS room_to_treatment_minutes
FROM v WHERE a IS NOT NULL AND r IS NOT NULL
