-- Each watch-listed project's yearly budget and spending.
SELECT ano_eje, producto_proyecto, count(*) AS line_count, sum(budget)::DOUBLE AS monto_pim,
       sum(accrued)::DOUBLE AS monto_devengado
FROM (${watchlist_lines})
GROUP BY ALL
