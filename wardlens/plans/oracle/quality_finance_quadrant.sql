-- Quadrant of site mean margin against site mean readmission, cut at network means.
WITH s AS (
  SELECT hospital_id, AVG(profit_margin)::DOUBLE AS margin, AVG(readmission_rate)::DOUBLE AS readmission
  FROM financials GROUP BY hospital_id
), n AS (
  SELECT AVG(profit_margin)::DOUBLE AS network_margin, AVG(readmission_rate)::DOUBLE AS network_readmission FROM financials
)
SELECT s.hospital_id, s.margin, s.readmission, n.network_margin, n.network_readmission,
  CASE WHEN s.margin IS NULL OR s.readmission IS NULL THEN NULL
       WHEN s.margin >= n.network_margin AND s.readmission <= n.network_readmission THEN 'high margin, low readmission'
       WHEN s.margin >= n.network_margin THEN 'high margin, high readmission'
       WHEN s.readmission <= n.network_readmission THEN 'low margin, low readmission'
       ELSE 'low margin, high readmission' END AS quadrant
FROM s, n
