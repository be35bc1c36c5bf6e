-- Trend refitted at each month a site reported, by joining every origin with all earlier rows.
WITH f AS (SELECT hospital_id, (year - 2024) * 12 + month AS x, measure, y::DOUBLE AS y FROM financials,
    LATERAL (VALUES ('revenue', revenue), ('operational_cost', operational_cost)) AS v(measure, y) WHERE month IS NOT NULL),
m AS (SELECT hospital_id, measure, x, avg(y) AS y FROM f GROUP BY ALL),
s AS (SELECT o.hospital_id, o.measure, o.x, o.y AS naive, count(*)::DOUBLE AS n, sum(f.x)::DOUBLE AS sx, sum(f.x * f.x)::DOUBLE AS sxx, sum(f.y) AS sy, sum(f.x * f.y) AS sxy
      FROM m o JOIN f ON f.hospital_id = o.hospital_id AND f.measure = o.measure AND f.x <= o.x GROUP BY ALL),
l AS (SELECT *, (n * sxy - sx * sy) / nullif(n * sxx - sx * sx, 0) AS b FROM s),
p AS (SELECT l.hospital_id, l.measure, step, (sy - b * sx) / n + b * (l.x + step) AS p, a.y AS a, naive
      FROM l, range(1, 7) t(step), m a WHERE a.hospital_id = l.hospital_id AND a.measure = l.measure AND a.x = l.x + step)
SELECT hospital_id, measure, step::INT AS step, count(*) AS n, avg(abs(p - a)) AS mean_abs_error, avg(p - a) AS bias, avg(abs(naive - a)) AS naive_abs_error
FROM p WHERE p IS NOT NULL AND a IS NOT NULL AND naive IS NOT NULL GROUP BY ALL
