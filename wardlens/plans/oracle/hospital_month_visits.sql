-- Visit-side monthly fact per site.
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
SELECT hospital_id, y AS year, mo AS month, COUNT(*) AS visits, COUNT(DISTINCT patient_id) AS patients,
  AVG(wait_time_minutes) AS avg_wait, AVG(treatment_delay_minutes) AS avg_delay,
  100.0 * COUNT(*) FILTER (WHERE wait_time_minutes > 30) / NULLIF(COUNT(wait_time_minutes), 0) AS wait_breach_pct,
  100.0 * COUNT(*) FILTER (WHERE treatment_delay_minutes > 60) / NULLIF(COUNT(treatment_delay_minutes), 0) AS delay_breach_pct,
  AVG(satisfaction) AS avg_satisfaction
FROM cv GROUP BY ALL
