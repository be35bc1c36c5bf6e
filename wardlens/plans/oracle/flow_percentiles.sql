-- Wait and delay distribution, network row (null site) and one row per site with values.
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
, l AS (
  SELECT hospital_id, 'wait' AS stage, wait_time_minutes AS v FROM cv
  UNION ALL SELECT hospital_id, 'delay', treatment_delay_minutes FROM cv
), g AS (
  SELECT hospital_id, stage, COUNT(v) AS n, MIN(v) AS min, quantile_cont(v, 0.5) AS p50, AVG(v) AS mean,
    quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95, MAX(v) AS max
  FROM l GROUP BY GROUPING SETS ((hospital_id, stage), (stage))
)
SELECT * FROM g WHERE n > 0
