-- Each unit's cumulative spending by month.
WITH curve AS (
    SELECT sec_ejec, ano_eje, month,
           coalesce(sum(monto_devengado) FILTER (mes_eje = month), 0)::DOUBLE AS devengado,
           coalesce(sum(monto_devengado) FILTER (mes_eje BETWEEN 1 AND month), 0)::DOUBLE
               AS cumulative,
           coalesce(sum(monto_pim), 0)::DOUBLE AS pim
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM (${unit_rows}))
    GROUP BY ALL
)
SELECT c.* RENAME (month AS mes_eje), if(c.pim > 0, c.cumulative / c.pim, NULL) AS execution_rate,
       p.cumulative AS previous_cumulative
FROM curve AS c
LEFT JOIN curve AS p ON (p.sec_ejec, p.ano_eje + 1, p.month) = (c.sec_ejec, c.ano_eje, c.month)
