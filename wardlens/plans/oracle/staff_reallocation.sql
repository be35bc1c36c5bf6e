-- Every spare person and every open place gets a number of its own; equal numbers of a region meet.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
z AS (SELECT max(arrival_ts)::DATE AS d FROM cur),
l AS (SELECT CASE WHEN d = last_day(d) THEN date_trunc('month', d) ELSE date_trunc('month', d) - INTERVAL 1 MONTH END AS m3 FROM z),
v AS (SELECT hospital_id, count(*) FILTER (date_trunc('month', arrival_ts::TIMESTAMP) = m3 - INTERVAL 2 MONTH) AS v1, count(*) FILTER (date_trunc('month', arrival_ts::TIMESTAMP) = m3) AS v3 FROM cur, l GROUP BY ALL),
h AS (SELECT * FROM staffing QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY year DESC, month DESC, submitted_at DESC, headcount DESC) = 1),
s AS (SELECT region, hospital_id, headcount AS h, headcount * greatest(0, 1.5 - 0.5 * v1 / v3) AS w FROM hospital JOIN v USING (hospital_id) JOIN h USING (hospital_id) WHERE v3 > 0 AND headcount > 0),
t AS (SELECT region, hospital_id, round(h - w * sum(h) OVER r / nullif(sum(w) OVER r, 0), 6) AS spare FROM s WINDOW r AS (PARTITION BY region)),
p AS (SELECT region, hospital_id, spare > 0 AS lends, unnest(range(floor(abs(spare))::BIGINT)) AS k FROM t),
n AS (SELECT *, row_number() OVER (PARTITION BY region, lends ORDER BY hospital_id, k) AS person FROM p)
SELECT a.region, a.hospital_id AS from_hospital_id, b.hospital_id AS to_hospital_id, count(*) AS staff
FROM n a JOIN n b ON a.region = b.region AND a.person = b.person AND a.lends AND NOT b.lends GROUP BY ALL
