-- Unrounded means and the risk class per stored hospital name.
WITH s AS (
  SELECT h.hospital_name,
    AVG(f.profit_margin) AS margin,
    AVG(f.bed_occupancy_rate) AS occupancy,
    SUM(f.government_funding) / NULLIF(SUM(f.revenue), 0) AS gov_dependency,
    AVG(f.readmission_rate) AS readmit_rate,
    AVG(f.avg_burnout_index) AS burnout
  FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
  GROUP BY h.hospital_name
)
SELECT hospital_name, margin, occupancy, gov_dependency, readmit_rate, burnout,
  CASE WHEN margin < 0.16 AND gov_dependency > 0.12 THEN 'HIGH RISK'
       WHEN margin < 0.18 THEN 'WATCH' ELSE 'STABLE' END AS risk_flag
FROM s
