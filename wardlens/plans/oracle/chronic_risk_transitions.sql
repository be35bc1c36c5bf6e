-- Consecutive visits of a patient with a known risk band.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
b AS (SELECT *, upper(left(trim(chronic_risk), 1)) || lower(substr(trim(chronic_risk), 2)) AS band FROM cur WHERE patient_id IS NOT NULL AND trim(chronic_risk) <> ''),
n AS (SELECT patient_id, band AS f, arrival_ts::DATE AS d, lead(band) OVER w AS t, lead(arrival_ts::DATE) OVER w AS td, lead(icu_flag) OVER w AS icu
      FROM b WINDOW w AS (PARTITION BY patient_id ORDER BY arrival_ts, visit_id)),
g AS (SELECT CASE WHEN p.patient_id IS NULL THEN 'Unregistered' ELSE coalesce(p.chronic_condition, 'None') END AS chronic_condition, f AS from_band, t AS to_band,
        count(*) AS transitions, quantile_cont(date_diff('day', d, td), 0.5)::DOUBLE AS median_days, avg((icu = 1)::INT) AS next_icu_rate
      FROM n LEFT JOIN patients p USING (patient_id) WHERE t IS NOT NULL GROUP BY ALL)
SELECT chronic_condition, from_band, to_band, transitions, transitions / sum(transitions) OVER (PARTITION BY chronic_condition, from_band) AS probability, median_days, next_icu_rate FROM g
