-- The ten projects with the most unspent budget in each entity and year.
WITH sums AS (
    SELECT ano_eje, trim(pliego) AS pliego, cui, ${budget_and_spending}, pim - devengado AS rest
    FROM (${project_rows})
    WHERE ano_eje IS NOT NULL AND trim(pliego) <> ''
    GROUP BY 1, 2, 3
)
SELECT ano_eje, pliego, row_number() OVER (entity ORDER BY rest DESC, cui)::INT AS place, cui,
       pim::DOUBLE AS pim, devengado::DOUBLE AS devengado, rest::DOUBLE AS unspent,
       rest::DOUBLE / sum(rest) OVER entity AS unspent_share
FROM sums
WHERE rest > 0
WINDOW entity AS (PARTITION BY ano_eje, pliego)
QUALIFY place <= 10
