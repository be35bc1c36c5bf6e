-- Next visit of the same patient 1..30 calendar days later, by the patient's registered chronic condition.
WITH cur AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
), o AS (
  SELECT patient_id, (arrival_ts AT TIME ZONE 'UTC')::DATE AS d,
    lead((arrival_ts AT TIME ZONE 'UTC')::DATE) OVER (PARTITION BY patient_id ORDER BY arrival_ts, visit_id) AS nd
  FROM cur WHERE patient_id IS NOT NULL
), per_patient AS (
  SELECT patient_id, COUNT(*) AS visits, COUNT(*) FILTER (WHERE nd - d BETWEEN 1 AND 30) AS readmissions
  FROM o GROUP BY patient_id
), reg AS (
  SELECT patient_id, any_value(COALESCE(NULLIF(trim(chronic_condition), ''), 'none')) AS condition
  FROM patients GROUP BY patient_id
)
SELECT COALESCE(reg.condition, 'unregistered') AS chronic_condition, COUNT(*) AS patients,
  SUM(visits)::BIGINT AS visits, SUM(readmissions)::BIGINT AS readmissions,
  SUM(readmissions)::DOUBLE / SUM(visits) AS readmission_rate
FROM per_patient p LEFT JOIN reg USING (patient_id)
GROUP BY 1
