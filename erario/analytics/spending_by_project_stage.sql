-- Project spending by the stage in force at the end of its month.
WITH points AS (SELECT cui, reported_at, max(stage) AS stage FROM (${status_reports}) GROUP BY ALL),
spending AS (
    SELECT *, make_date(ano_eje, mes_eje, 1) + INTERVAL 1 MONTH AS next_month
    FROM (${project_rows})
    WHERE ano_eje IS NOT NULL AND mes_eje BETWEEN 1 AND 12
)
SELECT ano_eje, mes_eje, stage, count(DISTINCT s.cui) AS projects,
       sum(coalesce(monto_devengado, 0))::DOUBLE AS devengado
FROM spending AS s ASOF LEFT JOIN points AS p ON s.cui = p.cui AND next_month > reported_at
GROUP BY ALL
