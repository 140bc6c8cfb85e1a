-- National totals: archived years from the ledger, open years from their newest copy.
WITH copies AS (SELECT * FROM (${newest_copy_rows}) WHERE ano_eje IN (2026, 2027))
SELECT * EXCLUDE (girado)
FROM (
    SELECT ano_eje, sector_nombre, tipo_act_proy_nombre,
           if(ano_eje <= 2025, 'history', 'daily') AS origin, ${measure_totals}
    FROM (FROM copies UNION ALL BY NAME FROM ledger ANTI JOIN copies USING (ano_eje))
    WHERE ano_eje BETWEEN 2020 AND 2027 AND nivel_gobierno = 'E' AND sector_nombre IS NOT NULL
    GROUP BY ALL
)
