-- The ledger's projects that the registry lacks.
SELECT cui, min(ano_eje) AS first_year, max(ano_eje) AS last_year,
       sum(coalesce(monto_pim, 0))::DOUBLE AS pim,
       sum(coalesce(monto_devengado, 0))::DOUBLE AS devengado
FROM (${project_rows})
WHERE NOT EXISTS (FROM registry_detail WHERE ${registry_cui} = cui)
GROUP BY cui
