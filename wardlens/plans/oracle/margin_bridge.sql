-- Months that have rows in both years, joined year to year.
WITH f AS (SELECT DISTINCT * FROM financials WHERE month IS NOT NULL AND revenue IS NOT NULL),
m AS (SELECT hospital_id, year, month, sum(revenue)::DOUBLE AS r, sum(operational_cost)::DOUBLE AS c, sum(staffing_cost)::DOUBLE AS s,
        sum(emergency_department_cost)::DOUBLE AS e, sum(icu_cost)::DOUBLE AS i FROM f GROUP BY ALL),
y AS (SELECT a.hospital_id, a.year, count(*)::INT AS months, sum(a.r) AS r, sum(a.c) AS c, sum(a.s) AS s, sum(a.e) AS e, sum(a.i) AS i,
        sum(b.r) AS r0, sum(b.c) AS c0, sum(b.s) AS s0, sum(b.e) AS e0, sum(b.i) AS i0
      FROM m a JOIN m b ON a.hospital_id = b.hospital_id AND a.month = b.month AND a.year = b.year + 1 GROUP BY ALL)
SELECT hospital_id, year, months, 1 - c0 / r0 AS prior_margin, 1 - c / r AS margin, s0 / r0 - s / r AS staffing_effect, e0 / r0 - e / r AS emergency_effect,
  i0 / r0 - i / r AS icu_effect, (c0 - s0 - e0 - i0) / r0 - (c - s - e - i) / r AS other_effect
FROM y WHERE r <> 0 AND r0 <> 0
