-- Each site-month as known seven days after its end, and as known now.
WITH d AS (SELECT *, date_trunc('month', arrival_ts) AS m FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id, loaded_at) = 1),
months AS (SELECT DISTINCT m FROM d),
v AS (SELECT true AS f, d.* FROM months c JOIN d ON d.loaded_at <= c.m + INTERVAL 1 MONTH + INTERVAL 7 DAY
        QUALIFY row_number() OVER (PARTITION BY c.m, visit_id ORDER BY loaded_at DESC) = 1 AND d.m = c.m
      UNION ALL SELECT false, * FROM (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1)),
x AS (SELECT *, CASE WHEN treatment_delay_minutes >= 0 THEN treatment_delay_minutes END AS t, CASE WHEN trim(outcome) <> '' THEN (lower(trim(outcome)) = 'died')::INT END AS k FROM v)
SELECT hospital_id, year(m)::INT AS year, month(m)::INT AS month, count(*) FILTER (f) AS first_visits, count(*) FILTER (NOT f) AS now_visits,
  avg(t) FILTER (f) AS first_avg_delay, avg(t) FILTER (NOT f) AS now_avg_delay, avg(k) FILTER (f) AS first_mortality, avg(k) FILTER (NOT f) AS now_mortality
FROM x GROUP BY ALL
