-- Each project's latest monthly plan beside its spending.
WITH filings AS (
    SELECT *, ${registry_cui} AS cui, ${number(anio_proceso)} AS year,
           ${time(fecha_registro)} AS filed
    FROM registry_followup
    WHERE cui IS NOT NULL AND year BETWEEN 2020 AND 2027 AND year = floor(year)
    QUALIFY filed = max(filed) OVER (PARTITION BY cui, year)
),
cells AS (
    SELECT cui, year::INT AS ano_eje, unnest(range(1, 13))::INT AS mes_eje,
           unnest(list_value(*COLUMNS('^prog_inicial_'))) AS first_plan,
           unnest(list_value(*COLUMNS('^prog_actual_'))) AS last_plan
    FROM filings
),
plans AS (
    SELECT cui, ano_eje, mes_eje, coalesce(max(${number(first_plan)}), 0) AS initial,
           coalesce(max(${number(last_plan)}), 0) AS planned
    FROM cells
    GROUP BY ALL
)
SELECT cui, ano_eje, mes_eje, initial::DOUBLE AS planned_initial,
       planned::DOUBLE AS planned_current,
       coalesce(t.devengado, 0)::DOUBLE AS devengado,
       sum(planned - coalesce(t.devengado, 0)::DECIMAL(28, 10))
           OVER (PARTITION BY cui, ano_eje ORDER BY mes_eje)::DOUBLE AS backlog
FROM plans LEFT JOIN (${project_month_totals}) AS t USING (cui, ano_eje, mes_eje)
