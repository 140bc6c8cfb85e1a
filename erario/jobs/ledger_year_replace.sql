-- Totals of the ledger once strictly newer copies have replaced their years.
WITH newer AS (
    SELECT c.*, true AS replaced
    FROM (${newest_copy_rows}) AS c
    LEFT JOIN (${preferred_sources}) AS s ON load_unit = ano_eje::VARCHAR
    WHERE s.last_modified IS NULL OR c.last_modified > s.last_modified
)
SELECT ano_eje, mes_eje, sec_ejec, coalesce(replaced, false) AS replaced, count(*) AS row_count,
       sum(monto_pim)::DOUBLE AS pim, sum(monto_devengado)::DOUBLE AS devengado
FROM (FROM newer UNION ALL BY NAME FROM ledger ANTI JOIN newer USING (ano_eje))
GROUP BY ALL
