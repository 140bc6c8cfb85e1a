-- The cells that each year's newest copy adds, removes or changes.
WITH copies AS (${newest_copy_rows}),
before AS (
    SELECT struct_pack(ano_eje, sec_ejec, sec_func, meta, rubro, mes_eje) AS cell,
           ${budget_and_spending}
    FROM ledger SEMI JOIN copies USING (ano_eje)
    GROUP BY ALL
),
after AS (
    SELECT struct_pack(ano_eje, sec_ejec, sec_func, meta, rubro, mes_eje) AS cell,
           ${budget_and_spending}
    FROM copies
    GROUP BY ALL
)
SELECT unnest(coalesce(b.cell, a.cell)),
       CASE WHEN b.pim IS NULL THEN 'added' WHEN a.pim IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       b.pim::DOUBLE AS old_pim, a.pim::DOUBLE AS new_pim,
       b.devengado::DOUBLE AS old_devengado, a.devengado::DOUBLE AS new_devengado
FROM before AS b FULL JOIN after AS a ON b.cell IS NOT DISTINCT FROM a.cell
WHERE b.pim IS DISTINCT FROM a.pim OR b.devengado IS DISTINCT FROM a.devengado
