-- The visit fact: current visits with dimension keys, severity label and bucket.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1)
SELECT visit_id, coalesce(h.hospital_id, -1) AS hospital_key, coalesce(p.patient_id, -1) AS patient_key, strftime(arrival_ts, '%Y%m%d')::INT AS date_key,
  CASE severity WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Urgent' WHEN 4 THEN 'Resus' ELSE 'Unknown' END AS severity_label,
  CASE WHEN severity IN (1, 2) THEN 'Lower' WHEN severity IN (3, 4) THEN 'High' ELSE 'Unknown' END AS severity_bucket, icu_flag, emergency_flag,
  CASE WHEN wait_time_minutes >= 0 THEN wait_time_minutes END AS wait_minutes, CASE WHEN treatment_delay_minutes >= 0 THEN treatment_delay_minutes END AS delay_minutes,
  satisfaction, CASE WHEN trim(outcome) <> '' THEN (lower(trim(outcome)) = 'died')::INT END AS died, complaint_flag
FROM cur LEFT JOIN (SELECT DISTINCT hospital_id FROM hospital) h USING (hospital_id) LEFT JOIN (SELECT DISTINCT patient_id FROM patients) p ON p.patient_id = cur.patient_id
