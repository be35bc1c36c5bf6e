-- Per site, current cleansed visits by ISO weekday and UTC hour of arrival.
WITH cur AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
), cv AS (
  SELECT hospital_id,
    isodow(arrival_ts AT TIME ZONE 'UTC')::INT AS weekday,
    hour(arrival_ts AT TIME ZONE 'UTC')::INT AS hour,
    CASE WHEN wait_time_minutes >= 0 THEN wait_time_minutes END AS w,
    CASE WHEN treatment_delay_minutes >= 0 THEN treatment_delay_minutes END AS d
  FROM cur
), slots AS (
  SELECT hospital_id, weekday, hour, COUNT(*) AS visits, AVG(w) AS avg_wait_minutes, AVG(d) AS avg_delay_minutes,
    100.0 * COUNT(*) FILTER (WHERE w > 30) / NULLIF(COUNT(w), 0) AS wait_breach_pct
  FROM cv GROUP BY ALL
)
SELECT hospital_id, weekday, hour, visits::BIGINT AS visits,
  visits / SUM(visits) OVER (PARTITION BY hospital_id) AS share_of_site,
  avg_wait_minutes, avg_delay_minutes, wait_breach_pct
FROM slots
