-- Five data-quality counts on the finance facts.
WITH sm AS (
  SELECT hospital_id, year, month, COUNT(*) AS n FROM financials GROUP BY ALL
), span AS (
  SELECT hospital_id, MAX(year * 12 + month) - MIN(year * 12 + month) + 1 - COUNT(*) AS missing
  FROM sm WHERE month IS NOT NULL GROUP BY hospital_id
)
SELECT 'orphan_rows' AS "check", COUNT(*)::BIGINT AS "count", COUNT(*)::BIGINT AS rows_affected
FROM financials f WHERE NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_id = f.hospital_id)
UNION ALL
SELECT 'duplicate_site_months', COUNT(*)::BIGINT, COALESCE(SUM(n), 0)::BIGINT FROM sm WHERE month IS NOT NULL AND n > 1
UNION ALL
SELECT 'null_month_rows', COUNT(*)::BIGINT, COUNT(*)::BIGINT FROM financials WHERE month IS NULL
UNION ALL
SELECT 'null_revenue_rows', COUNT(*)::BIGINT, COUNT(*)::BIGINT FROM financials WHERE revenue IS NULL
UNION ALL
SELECT 'missing_site_months', COALESCE(SUM(missing), 0)::BIGINT, 0::BIGINT FROM span
