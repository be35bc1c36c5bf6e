-- Visits in the three latest complete months per site, drift and next month.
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
, mx AS (SELECT MAX(arrival_ts AT TIME ZONE 'UTC') AS t FROM cur)
, m3 AS (SELECT CASE WHEN t::DATE >= last_day(t::DATE) THEN year(t) * 12 + month(t) - 1 ELSE year(t) * 12 + month(t) - 2 END AS m3 FROM mx)
, v AS (
  SELECT hospital_id,
    COUNT(*) FILTER (WHERE y * 12 + mo - 1 = m3 - 2) AS v1, COUNT(*) FILTER (WHERE y * 12 + mo - 1 = m3 - 1) AS v2,
    COUNT(*) FILTER (WHERE y * 12 + mo - 1 = m3) AS v3
  FROM cv, m3 WHERE y * 12 + mo - 1 BETWEEN m3 - 2 AND m3 GROUP BY hospital_id
)
SELECT hospital_id, v1, v2, v3, (v3 - v1) / 2.0 AS drift, v3 + (v3 - v1) / 2.0 AS forecast_next, v1 + v2 + v3 AS volume_3m,
  (rank() OVER (ORDER BY v1 + v2 + v3 DESC))::INTEGER AS volume_rank
FROM v
