-- The periods that each project spent in one stage.
WITH points AS (SELECT cui, reported_at, max(stage) AS stage FROM (${status_reports}) GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY cui ORDER BY reported_at)
              - row_number() OVER (PARTITION BY cui, stage ORDER BY reported_at) AS island
    FROM points
),
spells AS (
    SELECT cui, stage, min(reported_at) AS started, count(*) AS reports
    FROM islands GROUP BY cui, stage, island
)
SELECT cui, row_number() OVER history::INT AS spell_no, stage, started,
       lead(started) OVER history AS ended, reports,
       (ended::DATE - started::DATE)::INT AS days_in_stage
FROM spells
WINDOW history AS (PARTITION BY cui ORDER BY started)
