-- One row per current visit and failed validation check.
WITH cur AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
), cv AS (
  SELECT visit_id, patient_id, hospital_id, arrival_ts,
    CASE WHEN severity BETWEEN 1 AND 4 THEN severity END AS severity,
    NULLIF(array_to_string(list_transform(string_split(lower(regexp_replace(triage_priority, '^\s+|\s+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), '') AS triage_priority,
    icu_flag, emergency_flag,
    CASE WHEN wait_time_minutes >= 0 THEN wait_time_minutes END AS wait_time_minutes,
    CASE WHEN treatment_delay_minutes >= 0 THEN treatment_delay_minutes END AS treatment_delay_minutes,
    triage_note, satisfaction, satisfied,
    NULLIF(array_to_string(list_transform(string_split(lower(regexp_replace(outcome, '^\s+|\s+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), '') AS outcome,
    chronic_risk, complaint_flag, loaded_at,
    year(arrival_ts AT TIME ZONE 'UTC') AS y, month(arrival_ts AT TIME ZONE 'UTC') AS mo
  FROM cur
)
SELECT visit_id, reason, loaded_at FROM (
  SELECT c.visit_id, c.loaded_at, unnest([
    CASE WHEN c.patient_id IS NULL THEN 'null_patient' END,
    CASE WHEN c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id) THEN 'unknown_patient' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_id = c.hospital_id) THEN 'unknown_hospital' END,
    CASE WHEN c.severity IS NULL OR c.severity NOT BETWEEN 1 AND 4 THEN 'bad_severity' END,
    CASE WHEN c.wait_time_minutes < 0 OR c.treatment_delay_minutes < 0 THEN 'negative_minutes' END
  ]) AS reason
  FROM cur c
) WHERE reason IS NOT NULL
