-- Regions ranked by their transfer budget in each year.
SELECT ano_eje, gore, pim::DOUBLE AS pim, devengado::DOUBLE AS devengado,
       row_number() OVER (PARTITION BY ano_eje ORDER BY t.pim DESC, gore NULLS LAST)::INT
           AS budget_position
FROM (
    SELECT ano_eje, ${label(pliego)} AS gore, ${budget_and_spending}
    FROM (${transfer_rows})
    WHERE ano_eje BETWEEN 2020 AND 2027
    GROUP BY ALL
) AS t
