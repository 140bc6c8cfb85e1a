-- Totals per unit and goal of each year's newest copy.
SELECT ano_eje, sec_ejec, sec_func, stamp, count(*) AS row_count, sum(monto_pim)::DOUBLE AS pim,
       sum(monto_devengado)::DOUBLE AS devengado
FROM (${newest_copy_rows})
GROUP BY ALL
