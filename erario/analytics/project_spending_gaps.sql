-- Stretches of six months or more without spending.
WITH spending AS (
    SELECT cui, make_date(ano_eje, mes_eje, 1) AS month
    FROM (${project_rows})
    WHERE ano_eje <= 2026 AND mes_eje BETWEEN 1 AND 12
    GROUP BY ALL
    HAVING sum(monto_devengado) > 0
),
steps AS (
    SELECT *, lead(month, 1, DATE '2027-01-01') OVER (PARTITION BY cui ORDER BY month) AS next_month
    FROM spending
),
budgeted AS (
    SELECT cui FROM (${project_rows}) WHERE ano_eje = 2026 GROUP BY cui HAVING sum(monto_pim) > 0
)
SELECT cui, (month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_month - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month, next_month) - 1)::INT AS idle_months,
       year(next_month) <= 2026 AS resumed
FROM steps
WHERE idle_months >= 6 AND (resumed OR cui IN (FROM budgeted))
