-- Patients who arrived at the site in the 60 minutes up to each arrival, the visit itself not counted.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
c AS (SELECT hospital_id, count(*) OVER (PARTITION BY hospital_id ORDER BY arrival_ts RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW) - 1 AS crowd,
  CASE WHEN wait_time_minutes >= 0 THEN wait_time_minutes END AS w, CASE WHEN treatment_delay_minutes >= 0 THEN treatment_delay_minutes END AS d FROM cur)
SELECT hospital_id, crowd, count(*) AS visits, avg(w) AS avg_wait, avg(d) AS avg_delay,
  100.0::DOUBLE * count(*) FILTER (w > 30) / nullif(count(w), 0) AS wait_breach_pct, 100.0::DOUBLE * count(*) FILTER (d > 60) / nullif(count(d), 0) AS delay_breach_pct
FROM c GROUP BY ALL
