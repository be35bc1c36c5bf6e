-- Last year's visits of each month carried on by recent growth, and the staff that they need.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
c AS (SELECT hospital_id, year(arrival_ts) * 12 + month(arrival_ts) - 1 AS m, count(*) AS v FROM cur GROUP BY ALL),
l AS (SELECT year(d) * 12 + month(d) - 1 - (last_day(d) > d)::INT AS l FROM (SELECT max(arrival_ts)::DATE AS d FROM cur)),
h AS (SELECT hospital_id, year * 12 + month - 1 AS m, headcount AS h FROM staffing QUALIFY row_number() OVER (PARTITION BY hospital_id, year, month ORDER BY submitted_at DESC, headcount DESC) = 1),
a AS (SELECT hospital_id, l, sum(v) FILTER (m BETWEEN l - 2 AND l)::DOUBLE AS n3, sum(v) FILTER (m BETWEEN l - 14 AND l - 12) AS p3 FROM c, l GROUP BY ALL),
p AS (SELECT hospital_id, sum(coalesce(v, 0)) FILTER (m > l - 12 AND h IS NOT NULL)::DOUBLE / nullif(sum(h) FILTER (m > l - 12), 0) AS vph, arg_max(h, m) AS heads FROM h LEFT JOIN c USING (hospital_id, m), l WHERE m <= l GROUP BY ALL),
f AS (SELECT a.hospital_id, l + k AS m, coalesce(c.v, 0) AS ly, coalesce(n3, 0) / nullif(p3, 0) AS g, vph, heads
      FROM a CROSS JOIN range(1, 13) t(k) LEFT JOIN c ON c.hospital_id = a.hospital_id AND c.m = l + k - 12 LEFT JOIN p ON p.hospital_id = a.hospital_id)
SELECT hospital_id, (m // 12)::INT AS year, (m % 12 + 1)::INT AS month, ly AS last_year_visits, g AS growth, ly * g AS forecast_visits, vph AS visits_per_head,
  ly * g / nullif(vph, 0) AS needed_headcount, ly * g / nullif(vph, 0) - heads AS extra_headcount FROM f
