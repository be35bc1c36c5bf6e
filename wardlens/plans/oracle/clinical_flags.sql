-- Keyword flags per current visit from the lower-cased note.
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
SELECT visit_id, hospital_id,
  CASE WHEN contains(lower(triage_note), 'chest pain') OR contains(lower(triage_note), 'palpitations')
        OR contains(lower(triage_note), 'cold sweats') OR contains(lower(triage_note), 'shortness of breath') THEN 1 ELSE 0 END AS is_cardiac,
  CASE WHEN contains(lower(triage_note), 'cough') OR contains(lower(triage_note), 'wheezing')
        OR contains(lower(triage_note), 'congestion') OR contains(lower(triage_note), 'shortness of breath') THEN 1 ELSE 0 END AS is_respiratory,
  CASE WHEN contains(lower(triage_note), 'abdominal pain') OR contains(lower(triage_note), 'nausea')
        OR contains(lower(triage_note), 'cramping') OR contains(lower(triage_note), 'vomiting') THEN 1 ELSE 0 END AS is_abdominal
FROM cur
