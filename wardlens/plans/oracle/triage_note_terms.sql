-- Words and neighbouring pairs of each note, once per visit.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT visit_id, (icu_flag = 1)::INT AS icu, regexp_extract_all(lower(triage_note), '[\p{L}\p{M}\p{N}]+') AS w,
        (NOT regexp_matches(lower(triage_note), 'chest pain|palpitations|cold sweats|shortness of breath|cough|wheezing|congestion|abdominal pain|nausea|cramping|vomiting'))::INT AS unflagged FROM cur),
t AS (SELECT icu, unflagged, unnest(list_distinct(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS term FROM n WHERE len(w) > 0)
SELECT term, count(*) AS visits, sum(unflagged)::BIGINT AS unflagged_visits, avg(icu) AS icu_rate, avg(icu) / nullif((SELECT avg(icu) FROM n WHERE len(w) > 0), 0) AS lift
FROM t GROUP BY term
