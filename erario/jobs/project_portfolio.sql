-- A row per project that is active in 2026.
WITH active AS (
    SELECT cui, ${budget_and_spending} FROM (${project_rows}) WHERE ano_eje = 2026
    GROUP BY cui HAVING pim > 0 OR devengado > 0
),
lifetime AS (
    SELECT cui, sum(coalesce(monto_devengado, 0))::DOUBLE AS accrued_to_date
    FROM (${project_rows}) WHERE ano_eje <= 2026 GROUP BY cui
),
costs AS (
    SELECT ${registry_cui} AS cui, max(${number(costo_actualizado)})::DOUBLE AS cost
    FROM registry_detail GROUP BY ALL
),
works AS (
    SELECT cui, sum(done)::DOUBLE / sum(whole)::DOUBLE AS physical_progress
    FROM (SELECT DISTINCT *, ${registry_cui} AS cui, ${number(costo)} AS whole,
                 ${number(valorizacion_acumulada)} AS done
          FROM registry_components)
    WHERE whole > 0 AND done IS NOT NULL
    GROUP BY cui
),
stages AS (
    SELECT cui, last(stage ORDER BY reported_at, stage) AS stage
    FROM (${status_reports}) GROUP BY cui
)
SELECT cui, pim::DOUBLE AS pim, devengado::DOUBLE AS devengado, accrued_to_date, cost,
       if(cost > 0, accrued_to_date / cost, NULL) AS financial_progress, physical_progress, stage,
       EXISTS (FROM registry_closure WHERE ${registry_cui} = active.cui) AS is_closed
FROM active JOIN lifetime USING (cui)
LEFT JOIN costs USING (cui) LEFT JOIN works USING (cui) LEFT JOIN stages USING (cui)
