-- Cost shares per hospital name, weak margins against the rest.
WITH n AS (SELECT hospital_name, avg(profit_margin::DOUBLE) AS margin, sum(operational_cost)::DOUBLE AS c, sum(staffing_cost)::DOUBLE AS s, sum(emergency_department_cost)::DOUBLE AS e, sum(icu_cost)::DOUBLE AS i
           FROM financials JOIN hospital USING (hospital_id) GROUP BY ALL),
p AS (SELECT cost_part, margin < 0.16 AS weak, 100 * part / nullif(c, 0) AS share FROM n, LATERAL (VALUES ('staffing', s), ('emergency', e), ('icu', i)) v(cost_part, part) WHERE margin IS NOT NULL)
SELECT cost_part, count(share) FILTER (weak) AS weak_hospitals, count(share) FILTER (NOT weak) AS other_hospitals, avg(share) FILTER (weak) AS weak_share, avg(share) FILTER (NOT weak) AS other_share,
  avg(share) FILTER (weak) - avg(share) FILTER (NOT weak) AS difference, stddev_samp(share) FILTER (weak) AS weak_spread, stddev_samp(share) FILTER (NOT weak) AS other_spread FROM p GROUP BY ALL
