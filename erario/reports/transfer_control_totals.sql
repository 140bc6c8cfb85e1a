-- The control figures of each year of the transfer report.
SELECT y.ano_eje::INT AS ano_eje, count(mes_eje) AS report_rows, count(DISTINCT gore) AS regions,
       coalesce(sum(pim), 0) AS pim, coalesce(sum(devengado), 0) AS devengado,
       coalesce(sum(r.pim * cadena_completa), 0) AS pim_full_chain,
       coalesce(sum(r.pim * es_dyt), 0) AS pim_item_13
FROM range(2020, 2028) AS y (ano_eje)
LEFT JOIN (${regional_transfer_report}) AS r ON r.ano_eje = y.ano_eje
GROUP BY y.ano_eje
