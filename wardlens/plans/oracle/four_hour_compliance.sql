-- Share of measured visits treated within 240 minutes of arrival.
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
SELECT hospital_id, COUNT(*) AS measured, COUNT(*) FILTER (WHERE wait_time_minutes + treatment_delay_minutes <= 240) AS within_limit,
  100.0 * COUNT(*) FILTER (WHERE wait_time_minutes + treatment_delay_minutes <= 240) / COUNT(*) AS compliance_pct,
  100.0 * COUNT(*) FILTER (WHERE wait_time_minutes + treatment_delay_minutes <= 240) / COUNT(*) >= 95 AS meets_target
FROM cv WHERE wait_time_minutes IS NOT NULL AND treatment_delay_minutes IS NOT NULL GROUP BY hospital_id
