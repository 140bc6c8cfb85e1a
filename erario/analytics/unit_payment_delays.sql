-- How long each unit's accrued spending waits to be paid.
WITH balances AS (
    SELECT sec_ejec, ano_eje, month,
           coalesce(sum(monto_devengado) FILTER (mes_eje <= month), 0) AS accrued,
           coalesce(sum(monto_girado) FILTER (mes_eje <= month), 0) AS paid,
           coalesce(sum(monto_devengado), 0) AS year_accrued,
           coalesce(sum(monto_girado), 0) AS year_paid
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM (${unit_rows}))
    WHERE mes_eje BETWEEN 1 AND 12
    GROUP BY ALL
),
reach AS (
    SELECT ano_eje, max(mes_eje) AS last_month
    FROM (${unit_rows}) WHERE mes_eje BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT sec_ejec, ano_eje, year_accrued::DOUBLE AS devengado, year_paid::DOUBLE AS girado,
       max(greatest(accrued - paid, 0))::DOUBLE AS peak_unpaid,
       if(year_accrued > 0, sum(greatest(accrued - paid, 0))::DOUBLE / year_accrued, NULL)
           AS mean_delay_months,
       min(month) FILTER (least(accrued, year_accrued) > greatest(year_paid, 0))
           AS oldest_unpaid_month
FROM balances JOIN reach USING (ano_eje)
WHERE month <= last_month
GROUP BY sec_ejec, ano_eje, year_accrued, year_paid
