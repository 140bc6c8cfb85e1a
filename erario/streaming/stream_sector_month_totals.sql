-- National totals by sector, spending type and month.
SELECT sector_nombre, tipo_act_proy_nombre, ano_eje, mes_eje, count(*) AS row_count,
       ${measure_totals}
FROM ledger
WHERE nivel_gobierno = 'E' AND sector_nombre IS NOT NULL
GROUP BY ALL
