-- Top 20 scores, ties by visit_id.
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
, s AS (SELECT visit_id, patient_id, hospital_id, (1.2 * severity + 3 * icu_flag + 2 * emergency_flag + CASE WHEN treatment_delay_minutes > 60 THEN 1.5 ELSE 0.0 END)::DOUBLE AS score, treatment_delay_minutes FROM cv)
SELECT (row_number() OVER (ORDER BY score DESC, visit_id))::INTEGER AS audit_rank, visit_id, patient_id, hospital_id, score, treatment_delay_minutes
FROM s WHERE score IS NOT NULL ORDER BY score DESC, visit_id LIMIT 20
