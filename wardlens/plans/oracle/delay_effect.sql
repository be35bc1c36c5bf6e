-- Delayed against prompt visits within equal acuity, ICU and emergency status.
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
, d AS (
  SELECT severity, icu_flag, emergency_flag, treatment_delay_minutes > 60 AS delayed,
    CASE WHEN outcome IS NULL THEN NULL WHEN lower(outcome) = 'died' THEN 1.0 ELSE 0.0 END AS died,
    (1.2 * severity + 3 * icu_flag + 2 * emergency_flag + CASE WHEN treatment_delay_minutes > 60 THEN 1.5 ELSE 0.0 END)::DOUBLE AS score
  FROM cv WHERE severity IS NOT NULL AND treatment_delay_minutes IS NOT NULL
)
SELECT severity, icu_flag, emergency_flag,
  COUNT(*) FILTER (WHERE delayed) AS n_delayed, COUNT(*) FILTER (WHERE NOT delayed) AS n_prompt,
  AVG(died) FILTER (WHERE delayed) AS mortality_delayed, AVG(died) FILTER (WHERE NOT delayed) AS mortality_prompt,
  AVG(died) FILTER (WHERE delayed) - AVG(died) FILTER (WHERE NOT delayed) AS mortality_difference,
  AVG(score) FILTER (WHERE delayed) AS mean_score_delayed, AVG(score) FILTER (WHERE NOT delayed) AS mean_score_prompt
FROM d GROUP BY ALL
