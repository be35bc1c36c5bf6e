-- Every split is tried; its error is the summed squared deviation from the mean of each part.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
k AS (SELECT hospital_id, date_trunc('month', arrival_ts)::DATE AS mo, avg(wait_time_minutes) FILTER (wait_time_minutes >= 0) AS wait,
        avg(treatment_delay_minutes) FILTER (treatment_delay_minutes >= 0) AS delay, avg(satisfaction) FILTER (satisfaction >= 0) AS satisfaction,
        avg((lower(trim(outcome)) = 'died')::INT) FILTER (trim(outcome) <> '') AS mortality
      FROM cur WHERE last_day(arrival_ts::DATE) <= (SELECT max(arrival_ts)::DATE FROM cur) GROUP BY ALL),
s AS (SELECT hospital_id, metric, mo, round(value, 9) AS value FROM (UNPIVOT k ON wait, delay, satisfaction, mortality INTO NAME metric VALUE value)),
w AS (SELECT hospital_id, metric, var_pop(value) * count(*) AS total FROM s GROUP BY ALL HAVING min(value) < max(value)),
p AS (SELECT c.hospital_id, c.metric, c.mo, avg(s.value) FILTER (s.mo < c.mo) AS before, avg(s.value) FILTER (s.mo >= c.mo) AS after,
        1 - (var_pop(s.value) FILTER (s.mo < c.mo) * count(*) FILTER (s.mo < c.mo) + var_pop(s.value) FILTER (s.mo >= c.mo) * count(*) FILTER (s.mo >= c.mo)) / total AS explained
      FROM s c JOIN s USING (hospital_id, metric) JOIN w USING (hospital_id, metric) GROUP BY c.hospital_id, c.metric, c.mo, total
      HAVING count(*) FILTER (s.mo < c.mo) >= 3 AND count(*) FILTER (s.mo >= c.mo) >= 3)
SELECT hospital_id, metric, year(mo)::INT AS year, month(mo)::INT AS month, before, after, explained
FROM p QUALIFY row_number() OVER (PARTITION BY hospital_id, metric ORDER BY round(explained, 9) DESC, mo) = 1
