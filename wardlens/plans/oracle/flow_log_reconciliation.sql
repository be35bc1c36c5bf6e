-- Current visits of the log matched with the visits of the event stream, from its first day on.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT visit_id, min(ts) FILTER (kind = 'arrived') AS a, min(ts) FILTER (kind = 'roomed') AS r, min(ts) FILTER (kind = 'treated') AS t,
        arg_min(hospital_id, (ts, event_id)) AS h, min(ts)::DATE AS d FROM flow_events GROUP BY visit_id),
j AS (SELECT CASE WHEN c.visit_id IS NULL THEN h ELSE c.hospital_id END AS hospital_id, CASE WHEN c.visit_id IS NULL THEN d ELSE c.arrival_ts::DATE END AS day,
        c.visit_id AS cv, s.visit_id AS sv, CASE WHEN wait_time_minutes >= 0 THEN wait_time_minutes END AS w, CASE WHEN treatment_delay_minutes >= 0 THEN treatment_delay_minutes END AS y,
        (epoch_us(r) - epoch_us(a)) / 60000000.0::DOUBLE AS sw, (epoch_us(t) - epoch_us(r)) / 60000000.0::DOUBLE AS sy FROM cur c FULL JOIN s ON c.visit_id = s.visit_id)
SELECT hospital_id, day, count(*) FILTER (cv IS NOT NULL AND sv IS NOT NULL) AS in_both, count(*) FILTER (sv IS NULL) AS log_only, count(*) FILTER (cv IS NULL) AS stream_only,
  count(*) FILTER (w IS NOT NULL AND sw IS NOT NULL) AS wait_compared, count(*) FILTER (abs(sw - w) > 0.5) AS wait_differs,
  count(*) FILTER (y IS NOT NULL AND sy IS NOT NULL) AS delay_compared, count(*) FILTER (abs(sy - y) > 0.5) AS delay_differs
FROM j WHERE day >= (SELECT min(ts)::DATE FROM flow_events) GROUP BY ALL
