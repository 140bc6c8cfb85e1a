-- Budget and spending per project, year and month.
SELECT cui, ano_eje, coalesce(mes_eje, 0) AS mes_eje, ${budget_and_spending}
FROM (${project_rows})
WHERE ano_eje IS NOT NULL
GROUP BY ALL
