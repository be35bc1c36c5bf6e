-- Each visit carries the risk of its acuity, ICU and emergency status over the whole network.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
v AS (SELECT *, (lower(trim(outcome)) = 'died')::INT AS d FROM cur WHERE severity BETWEEN 1 AND 4 AND trim(outcome) <> ''),
r AS (SELECT hospital_id, d, avg(d) OVER (PARTITION BY severity, icu_flag, emergency_flag) AS risk FROM v),
s AS (SELECT hospital_id, count(*) AS visits, sum(d)::BIGINT AS deaths, sum(risk) AS expected_deaths, sum(risk * (1 - risk)) AS variance FROM r GROUP BY ALL),
q AS (SELECT hospital_id, visits, deaths, expected_deaths, deaths / nullif(expected_deaths, 0) AS ratio, sqrt(variance) / nullif(expected_deaths, 0) AS ratio_sd FROM s)
SELECT *, CASE WHEN ratio > 1 + 3 * ratio_sd THEN 'higher than expected' WHEN ratio < 1 - 3 * ratio_sd THEN 'lower than expected' ELSE 'as expected' END AS band FROM q
