-- Means per site and hour above 30 (wait) or 60 (delay) minutes, from the events known an hour after the window.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events ORDER BY event_id, ingest_ts),
w AS (SELECT DISTINCT date_trunc('hour', ts) AS s, date_trunc('hour', ts) + INTERVAL 2 HOUR AS due FROM e
      WHERE date_trunc('hour', ts) + INTERVAL 2 HOUR <= (SELECT max(ts) FROM flow_events)),
k AS (SELECT w.s, e.visit_id, any_value(hospital_id) AS hospital_id, min(ts) FILTER (kind = 'arrived') AS a,
        min(ts) FILTER (kind = 'roomed') AS r, min(ts) FILTER (kind = 'treated') AS t
      FROM w JOIN (SELECT DISTINCT visit_id, date_trunc('hour', ts) AS h FROM e WHERE kind IN ('roomed', 'treated')) v ON v.h = w.s
      JOIN e ON e.visit_id = v.visit_id AND e.ingest_ts <= w.due GROUP BY w.s, e.visit_id),
m AS (SELECT hospital_id, s, 'avg_wait_minutes' AS metric, epoch_us(r) - epoch_us(a) AS us, 30.0::DOUBLE AS lim FROM k WHERE date_trunc('hour', r) = s AND r >= a
      UNION ALL SELECT hospital_id, s, 'avg_delay_minutes', epoch_us(t) - epoch_us(r), 60.0 FROM k WHERE date_trunc('hour', t) = s AND t >= r),
g AS (SELECT hospital_id, s, metric, count(*) AS visits, round(avg(us / 60000000.0), 6) AS value, lim FROM m GROUP BY ALL)
SELECT hospital_id, s AS window_start, metric, visits, value, lim AS "limit", (value - lim) / lim AS excess FROM g WHERE value > lim
