-- The projects of entity 016 with budget or spending in 2026.
SELECT cui, pim::DOUBLE AS pim, devengado::DOUBLE AS devengado
FROM (
    SELECT cui, ${budget_and_spending}
    FROM (${sector_project_rows})
    WHERE ano_eje = 2026 AND entity = '016'
    GROUP BY cui
)
WHERE pim > 0 OR devengado > 0
