-- Priority review and under-capitalised flags per stored hospital name.
WITH s AS (
  SELECT h.hospital_name,
    AVG(f.profit_margin) AS margin,
    SUM(f.government_funding) / NULLIF(SUM(f.revenue), 0) AS gov,
    SUM(f.equipment_investment) AS equipment
  FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
  GROUP BY h.hospital_name
)
SELECT hospital_name, ROUND(margin, 3) AS margin, ROUND(gov, 3) AS gov_dependency,
  CAST(ROUND(equipment, 0) AS DOUBLE) AS equipment_spend,
  CASE WHEN margin < 0.16 THEN 'PRIORITY REVIEW'
       WHEN equipment < 1000000 THEN 'UNDER-CAPITALIZED' ELSE 'STABLE' END AS flag
FROM s
