-- Monthly project totals once the newest copies are merged in.
WITH stored AS (${project_month_totals}),
copies AS (${newest_copy_rows}),
fresh AS (WITH ledger AS (FROM copies) FROM (${project_month_totals}))
SELECT cui, ano_eje, mes_eje, n.pim::DOUBLE AS pim, n.devengado::DOUBLE AS devengado,
       CASE WHEN stored.pim IS NULL THEN 'inserted'
            WHEN (stored.pim, stored.devengado) <> (n.pim, n.devengado) THEN 'updated'
            ELSE 'kept' END AS last_action
FROM (FROM fresh UNION ALL FROM stored ANTI JOIN copies USING (ano_eje)) AS n
LEFT JOIN stored USING (cui, ano_eje, mes_eje)
