-- Site means of margin and readmission against the mean over sites of the same archetype.
WITH site AS (
  SELECT f.hospital_id, COALESCE(h.archetype, 'Unknown') AS archetype,
    AVG(f.profit_margin)::DOUBLE AS margin, AVG(f.readmission_rate)::DOUBLE AS readmission
  FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
  GROUP BY f.hospital_id, COALESCE(h.archetype, 'Unknown')
), v AS (
  SELECT hospital_id, archetype, 'margin' AS metric, margin AS value FROM site
  UNION ALL SELECT hospital_id, archetype, 'readmission', readmission FROM site
), p AS (
  SELECT archetype, metric, AVG(value) AS peer_value FROM v GROUP BY archetype, metric
)
SELECT v.hospital_id, v.archetype, v.metric, v.value, p.peer_value,
  100.0 * (v.value - p.peer_value) / NULLIF(p.peer_value, 0) AS deviation_pct
FROM v JOIN p USING (archetype, metric)
