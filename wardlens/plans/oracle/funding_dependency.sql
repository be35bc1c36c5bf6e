-- Government funding as a share of revenue per stored hospital name.
SELECT h.hospital_name,
  ROUND(SUM(f.government_funding) / NULLIF(SUM(f.revenue), 0), 3) AS gov_dependency_ratio,
  CAST(ROUND(SUM(f.government_funding), 0) AS DOUBLE) AS total_government_funding
FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
GROUP BY h.hospital_name
