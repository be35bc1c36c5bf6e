-- Pairs of a death and a survivor are compared group by group.
WITH cur AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1),
v AS (SELECT severity, lower(trim(outcome)) = 'died' AS d,
        round(1.2 * severity + 3 * icu_flag + 2 * emergency_flag + CASE WHEN treatment_delay_minutes > 60 THEN 1.5 ELSE 0 END, 1)::DOUBLE AS score
      FROM cur WHERE severity BETWEEN 1 AND 4 AND trim(outcome) <> ''),
g AS (SELECT score, severity, count(*) FILTER (d) AS deaths, count(*) FILTER (NOT d) AS lives FROM v GROUP BY ALL),
auc AS (SELECT sum(a.deaths * b.lives * CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END) / nullif(sum(a.deaths * b.lives), 0) AS score_auc,
               sum(a.deaths * b.lives * CASE WHEN a.severity > b.severity THEN 1 WHEN a.severity = b.severity THEN 0.5 ELSE 0 END) / nullif(sum(a.deaths * b.lives), 0) AS severity_auc FROM g a, g b),
l AS (SELECT DISTINCT score FROM v)
SELECT l.score, sum(deaths + lives) FILTER (g.score >= l.score)::BIGINT AS flagged, sum(deaths) FILTER (g.score >= l.score)::BIGINT AS flagged_deaths,
  flagged_deaths / nullif(sum(deaths), 0) AS sensitivity, coalesce(sum(lives) FILTER (g.score < l.score), 0) / nullif(sum(lives), 0) AS specificity,
  flagged_deaths / flagged AS precision, any_value(score_auc)::DOUBLE AS score_auc, any_value(severity_auc)::DOUBLE AS severity_auc
FROM l, g, auc GROUP BY l.score
