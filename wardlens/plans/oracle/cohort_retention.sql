-- Cohorts by first visit month; distinct patients active 0..3 months later.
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
, a AS (SELECT DISTINCT patient_id, y * 12 + mo - 1 AS m FROM cv WHERE patient_id IS NOT NULL)
, c AS (SELECT patient_id, m, MIN(m) OVER (PARTITION BY patient_id) AS cohort FROM a)
, s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c WHERE m = cohort GROUP BY cohort)
, g AS (SELECT cohort, cohort_size, o AS month_offset FROM s, generate_series(0, 3) t(o))
SELECT (g.cohort // 12)::INTEGER AS cohort_year, (g.cohort % 12 + 1)::INTEGER AS cohort_month, g.month_offset::INTEGER AS month_offset,
  g.cohort_size, COUNT(c.patient_id) AS active_patients, 100.0 * COUNT(c.patient_id) / g.cohort_size AS retention_pct
FROM g LEFT JOIN c ON c.cohort = g.cohort AND c.m - c.cohort = g.month_offset
GROUP BY g.cohort, g.month_offset, g.cohort_size
