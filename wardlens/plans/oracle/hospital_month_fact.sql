-- Finance, staffing and visits at site-month grain, each summarised alone.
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
, f AS (
  SELECT hospital_id, year, month, SUM(revenue)::DOUBLE AS revenue, SUM(operational_cost)::DOUBLE AS operational_cost
  FROM (SELECT DISTINCT * FROM financials) WHERE month IS NOT NULL GROUP BY ALL
), s AS (
  SELECT hospital_id, year, month, AVG(burnout_index::DOUBLE) AS burnout_index,
    SUM(CASE WHEN overtime_hours >= 0 THEN overtime_hours END)::DOUBLE AS overtime_hours
  FROM (SELECT DISTINCT * FROM staffing) WHERE month IS NOT NULL GROUP BY ALL
), v AS (
  SELECT hospital_id, y AS year, mo AS month, COUNT(*) AS visits, AVG(wait_time_minutes) AS avg_wait_minutes FROM cv GROUP BY ALL
)
SELECT hospital_id, year, month, f.revenue, f.operational_cost, s.burnout_index, s.overtime_hours,
  COALESCE(v.visits, 0) AS visits, v.avg_wait_minutes
FROM f FULL JOIN s USING (hospital_id, year, month) FULL JOIN v USING (hospital_id, year, month)
