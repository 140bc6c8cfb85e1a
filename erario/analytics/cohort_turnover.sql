-- How projects enter and leave the active portfolio.
WITH sums AS (
    SELECT cui, ano_eje, ${budget_and_spending}
    FROM (${project_rows})
    WHERE ano_eje BETWEEN 2020 AND 2027
    GROUP BY ALL
),
years AS (
    SELECT cui, ano_eje, coalesce(pim, 0)::DOUBLE AS pim,
           coalesce(devengado, 0)::DOUBLE AS devengado,
           coalesce(sums.pim > 0 OR sums.devengado > 0, false) AS active
    FROM (SELECT DISTINCT cui, unnest(range(2020, 2028))::INT AS ano_eje FROM sums)
    LEFT JOIN sums USING (cui, ano_eje)
)
SELECT cui, ano_eje,
       CASE WHEN NOT active THEN 'left'
            WHEN lag(active) OVER so_far THEN 'stayed'
            WHEN sum(active::INT) OVER so_far = 1 THEN 'entered'
            ELSE 'returned' END AS movement,
       pim, devengado
FROM years
WINDOW so_far AS (PARTITION BY cui ORDER BY ano_eje)
QUALIFY active OR lag(active) OVER so_far
