-- Pearson correlation of burnout with each measure of the same site, 0 to 3 months later.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
b AS (SELECT hospital_id, year * 12 + month AS m, avg(burnout_index::DOUBLE) AS b FROM (SELECT DISTINCT * FROM staffing) GROUP BY ALL),
v AS (SELECT hospital_id, year(arrival_ts) * 12 + month(arrival_ts) AS m, avg(wait_time_minutes) FILTER (wait_time_minutes >= 0) AS wait,
        avg(treatment_delay_minutes) FILTER (treatment_delay_minutes >= 0) AS delay, avg(satisfaction) AS satisfaction,
        avg((lower(trim(outcome)) = 'died')::INT) FILTER (trim(outcome) <> '') AS mortality FROM cur GROUP BY ALL),
k AS (UNPIVOT v ON wait, delay, satisfaction, mortality INTO NAME measure VALUE y
      UNION ALL SELECT hospital_id, year * 12 + month, 'readmission', avg(readmission_rate::DOUBLE) FROM financials WHERE month IS NOT NULL GROUP BY ALL)
SELECT q.measure, lag::INT AS lag, count(y) AS n, CASE WHEN min(b) < max(b) AND min(y) < max(y) THEN corr(b, y) END AS correlation
FROM (VALUES ('wait'), ('delay'), ('satisfaction'), ('mortality'), ('readmission')) q(measure) CROSS JOIN range(4) l(lag)
LEFT JOIN (SELECT k.measure, k.y, b.b, k.m - b.m AS gap FROM b JOIN k USING (hospital_id) WHERE b IS NOT NULL AND y IS NOT NULL) p ON p.measure = q.measure AND gap = lag GROUP BY ALL
