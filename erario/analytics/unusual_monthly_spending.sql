-- Months more than ten spreads away from a unit's usual spending in that month.
WITH cells AS (
    SELECT sec_ejec, ano_eje, mes_eje, (sum(coalesce(monto_devengado, 0)) * 100)::DOUBLE AS cents
    FROM (${unit_rows})
    WHERE mes_eje BETWEEN 1 AND 12
    GROUP BY ALL
),
centred AS (SELECT *, median(cents) OVER (PARTITION BY sec_ejec, mes_eje) AS centre FROM cells),
measured AS (
    SELECT *, median(abs(cents - centre)) OVER peers AS deviation, count(*) OVER peers AS years
    FROM centred
    WINDOW peers AS (PARTITION BY sec_ejec, mes_eje)
)
SELECT sec_ejec, ano_eje, mes_eje, cents / 100 AS devengado, centre / 100 AS usual,
       deviation / 100 AS spread, (cents - centre) / deviation AS score
FROM measured
WHERE years >= 5 AND deviation > 0 AND abs(cents - centre) > 10 * deviation
