-- Confusion matrix of the wait-and-delay satisfaction rule.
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
  SELECT wait_time_minutes < 30 AND treatment_delay_minutes < 60 AS pred, satisfied = 1 AS pos
  FROM cv WHERE satisfied IS NOT NULL AND wait_time_minutes IS NOT NULL AND treatment_delay_minutes IS NOT NULL
), m AS (
  SELECT COUNT(*) FILTER (WHERE pred AND pos) AS tp, COUNT(*) FILTER (WHERE NOT pred AND pos) AS fn,
         COUNT(*) FILTER (WHERE pred AND NOT pos) AS fp, COUNT(*) FILTER (WHERE NOT pred AND NOT pos) AS tn FROM p
)
SELECT tp, fn, fp, tn, tp + fn + fp + tn AS n,
  (tp + tn) / NULLIF(tp + fn + fp + tn, 0)::DOUBLE AS accuracy,
  tp / NULLIF(tp + fp, 0)::DOUBLE AS precision, tp / NULLIF(tp + fn, 0)::DOUBLE AS recall
FROM m
