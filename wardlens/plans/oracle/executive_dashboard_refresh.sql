-- Site measures against the network's, one card per need.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
o AS (SELECT hospital_id, (lower(trim(outcome)) = 'died')::INT AS d FROM cur WHERE trim(outcome) <> ''),
f AS (SELECT hospital_id, round(avg(profit_margin), 9) AS margin, round(avg(readmission_rate), 9) AS readmission FROM financials GROUP BY ALL),
s AS (SELECT hospital_id, margin, readmission, mortality FROM f FULL JOIN (SELECT hospital_id, round(avg(d), 9) AS mortality FROM o GROUP BY ALL) USING (hospital_id)),
n AS (SELECT round(avg(profit_margin), 9) AS nm, round(avg(readmission_rate), 9) AS nr, (SELECT round(avg(d), 9) FROM o) AS nd FROM financials),
c AS (SELECT hospital_id, 'Emergency Intervention' AS action, mortality AS value, nd AS network_value FROM s, n WHERE mortality > 2 * nd
  UNION ALL SELECT hospital_id, 'Financial Recovery', margin, nm FROM s, n WHERE margin < nm
  UNION ALL SELECT hospital_id, 'Post-Acute Care', readmission, nr FROM s, n WHERE readmission > nr),
a AS (FROM c UNION ALL SELECT hospital_id, 'Replicate Model', margin, nm FROM s, n WHERE margin IS NOT NULL AND readmission IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM c))
SELECT *, rank() OVER (PARTITION BY action ORDER BY round(abs(value - network_value), 9) DESC)::INT AS priority FROM a
