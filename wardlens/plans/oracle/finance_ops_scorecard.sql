-- Mean margin beside operational means per stored hospital name.
SELECT h.hospital_name,
  ROUND(AVG(f.profit_margin), 3) AS avg_profit_margin,
  ROUND(AVG(f.bed_occupancy_rate), 3) AS avg_occupancy,
  ROUND(AVG(f.avg_wait_time_minutes), 1) AS avg_wait,
  ROUND(AVG(f.readmission_rate), 3) AS avg_readmission,
  ROUND(AVG(f.avg_burnout_index), 3) AS avg_burnout,
  ROUND(SUM(f.government_funding) / NULLIF(SUM(f.revenue), 0), 3) AS gov_dependency
FROM financials f JOIN hospital h ON f.hospital_id = h.hospital_id
GROUP BY h.hospital_name
