-- National sectors ranked by execution rate.
WITH sums AS (
    SELECT ano_eje, sector_nombre, ${budget_and_spending}
    FROM ledger
    WHERE nivel_gobierno = 'E' AND sector_nombre IS NOT NULL AND ano_eje IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(pim) OVER (PARTITION BY ano_eje) AS year_pim,
           if(pim > 0, (SELECT 1 + count(*) FROM sums AS o
                        WHERE o.ano_eje = s.ano_eje AND o.pim > 0
                          AND o.devengado * s.pim > s.devengado * o.pim), NULL)::INT AS rate_rank
    FROM sums AS s
)
SELECT r.ano_eje, r.sector_nombre, r.pim::DOUBLE AS pim, r.devengado::DOUBLE AS devengado,
       if(r.pim > 0, r.devengado::DOUBLE / r.pim, NULL) AS execution_rate, r.rate_rank,
       p.rate_rank AS previous_rank,
       if(r.year_pim > 0, r.pim::DOUBLE / r.year_pim, NULL) AS budget_share
FROM ranked AS r
LEFT JOIN ranked AS p ON p.sector_nombre = r.sector_nombre AND p.ano_eje = r.ano_eje - 1
