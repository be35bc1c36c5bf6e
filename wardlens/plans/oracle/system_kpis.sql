-- Headline KPIs; visits and finance summarised separately.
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
, v AS (
  SELECT AVG(wait_time_minutes) AS avg_wait_minutes, AVG(satisfaction) AS avg_satisfaction,
    AVG(CASE WHEN outcome IS NULL THEN NULL WHEN lower(outcome) = 'died' THEN 1.0 ELSE 0.0 END) AS mortality_rate FROM cv
), f AS (
  SELECT AVG(readmission_rate::DOUBLE) AS readmission_rate, AVG(bed_occupancy_rate::DOUBLE) AS bed_occupancy_rate,
    AVG(profit_margin::DOUBLE) AS avg_profit_margin, SUM(revenue)::DOUBLE AS total_revenue FROM financials
)
SELECT avg_wait_minutes, readmission_rate, avg_satisfaction, mortality_rate, bed_occupancy_rate, avg_profit_margin, total_revenue FROM v, f
