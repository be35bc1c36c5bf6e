-- Next visit of the same patient 1..30 calendar days later, by site of the earlier visit.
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
, o AS (
  SELECT hospital_id, (arrival_ts AT TIME ZONE 'UTC')::DATE AS d,
    lead((arrival_ts AT TIME ZONE 'UTC')::DATE) OVER (PARTITION BY patient_id ORDER BY arrival_ts, visit_id) AS nd
  FROM cur WHERE patient_id IS NOT NULL
)
SELECT hospital_id, COUNT(*) AS visits, COUNT(*) FILTER (WHERE nd - d BETWEEN 1 AND 30) AS readmissions,
  (COUNT(*) FILTER (WHERE nd - d BETWEEN 1 AND 30))::DOUBLE / COUNT(*) AS readmission_rate
FROM o GROUP BY hospital_id
