-- One row per site: breaches, drift, top score, rule accuracy.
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
, g AS (
  SELECT hospital_id,
    100.0 * COUNT(*) FILTER (WHERE wait_time_minutes > 30) / NULLIF(COUNT(wait_time_minutes), 0) AS wait_breach_pct,
    100.0 * COUNT(*) FILTER (WHERE treatment_delay_minutes > 60) / NULLIF(COUNT(treatment_delay_minutes), 0) AS delay_breach_pct,
    COUNT(*) FILTER (WHERE y * 12 + mo - 1 = m3 - 2) AS v1, COUNT(*) FILTER (WHERE y * 12 + mo - 1 = m3) AS v3,
    MAX(1.2 * severity + 3 * icu_flag + 2 * emergency_flag + CASE WHEN treatment_delay_minutes > 60 THEN 1.5 ELSE 0.0 END)::DOUBLE AS max_score,
    (COUNT(*) FILTER (WHERE satisfied IS NOT NULL AND wait_time_minutes IS NOT NULL AND treatment_delay_minutes IS NOT NULL
        AND ((wait_time_minutes < 30 AND treatment_delay_minutes < 60) = (satisfied = 1))))::DOUBLE
      / NULLIF(COUNT(*) FILTER (WHERE satisfied IS NOT NULL AND wait_time_minutes IS NOT NULL AND treatment_delay_minutes IS NOT NULL), 0) AS rule_accuracy
  FROM cv, m3 GROUP BY hospital_id
)
SELECT hospital_id, wait_breach_pct, delay_breach_pct, (v3 - v1) / 2.0 AS volume_drift, v3 + (v3 - v1) / 2.0 AS forecast_next, max_score, rule_accuracy FROM g
