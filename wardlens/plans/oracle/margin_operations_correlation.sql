-- Pearson correlation of margin with each operational measure over rows where both are present.
WITH pairs AS (
  SELECT 'occupancy' AS metric, CAST(profit_margin AS DOUBLE) AS m, CAST(bed_occupancy_rate AS DOUBLE) AS x FROM financials
  UNION ALL SELECT 'wait', profit_margin, avg_wait_time_minutes FROM financials
  UNION ALL SELECT 'readmission', profit_margin, readmission_rate FROM financials
  UNION ALL SELECT 'burnout', profit_margin, avg_burnout_index FROM financials
)
SELECT metric, COUNT(*) FILTER (WHERE m IS NOT NULL AND x IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE m IS NOT NULL AND x IS NOT NULL) >= 2
        AND VAR_POP(m) FILTER (WHERE x IS NOT NULL) > 0 AND VAR_POP(x) FILTER (WHERE m IS NOT NULL) > 0
       THEN CORR(m, x) END AS correlation
FROM pairs GROUP BY metric
