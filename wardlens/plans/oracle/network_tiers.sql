-- Each current visit against network wait and delay percentiles.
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
, p AS (
  SELECT quantile_cont(wait_time_minutes, [0.5, 0.9, 0.95]) AS w, quantile_cont(treatment_delay_minutes, [0.5, 0.9, 0.95]) AS d FROM cv
)
SELECT visit_id, hospital_id, wait_time_minutes, treatment_delay_minutes,
  CASE WHEN wait_time_minutes IS NULL THEN NULL WHEN wait_time_minutes <= w[1] THEN 'Fast'
       WHEN wait_time_minutes <= w[2] THEN 'Typical' WHEN wait_time_minutes <= w[3] THEN 'Slow' ELSE 'Critical' END AS wait_tier,
  CASE WHEN treatment_delay_minutes IS NULL THEN NULL WHEN treatment_delay_minutes <= d[1] THEN 'Fast'
       WHEN treatment_delay_minutes <= d[2] THEN 'Typical' WHEN treatment_delay_minutes <= d[3] THEN 'Slow' ELSE 'Critical' END AS delay_tier
FROM cv, p
