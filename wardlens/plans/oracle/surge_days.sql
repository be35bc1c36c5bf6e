-- Site-days against the mean of the same weekday in the eight weeks before, missing dates as 0.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT hospital_id, arrival_ts::DATE AS day, count(*) AS n FROM cur GROUP BY ALL),
e AS (SELECT d.hospital_id, d.day, d.n, coalesce(sum(p.n), 0) / 8.0::DOUBLE AS x FROM d
      LEFT JOIN d p ON p.hospital_id = d.hospital_id AND d.day - p.day IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY ALL)
SELECT hospital_id, day, n AS visits, x AS expected, 2 * (sqrt(n) - sqrt(x)) AS surge_score FROM e JOIN (SELECT hospital_id, min(day) AS f FROM d GROUP BY ALL) USING (hospital_id)
WHERE day - f >= 56 AND 2 * (sqrt(n) - sqrt(x)) > 3
