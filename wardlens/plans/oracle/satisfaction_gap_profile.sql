-- Dissatisfied patients among those seen on time, by five attributes.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
t AS (SELECT * FROM cur WHERE wait_time_minutes >= 0 AND wait_time_minutes < 30 AND treatment_delay_minutes >= 0 AND treatment_delay_minutes < 60 AND satisfied IS NOT NULL),
a AS (SELECT attribute, coalesce(array_to_string(list_transform(string_split(value, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' '), 'Unknown') AS value, (satisfied = 0)::INT AS bad FROM t,
  LATERAL (VALUES ('site', hospital_id::VARCHAR), ('severity', CASE WHEN severity BETWEEN 1 AND 4 THEN severity::VARCHAR END), ('priority', nullif(trim(triage_priority), '')),
    ('outcome', nullif(trim(outcome), '')), ('complaint', complaint_flag::VARCHAR)) v(attribute, value))
SELECT attribute, value, count(*) AS visits, sum(bad)::BIGINT AS dissatisfied, avg(bad) AS dissatisfied_rate, avg(bad) / nullif((SELECT avg((satisfied = 0)::INT) FROM t), 0) AS lift FROM a GROUP BY ALL
