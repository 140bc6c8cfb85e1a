-- Spending between managing and receiving departments.
WITH flows AS (
    SELECT ano_eje, ${zero_stripped(departamento_ejecutora)} AS origin,
           ${zero_stripped(departamento_meta)} AS destination,
           sum(coalesce(monto_devengado, 0)) AS amount,
           count(DISTINCT nullif(trim(sec_ejec), '')) AS units
    FROM ledger
    WHERE ano_eje IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
)
SELECT f.ano_eje, f.origin, f.destination, f.amount::DOUBLE AS devengado, f.units,
       if(received > 0, f.amount::DOUBLE / received, NULL) AS destination_share,
       (f.amount - coalesce(back.amount, 0))::DOUBLE AS net_flow
FROM (SELECT *, sum(amount) OVER (PARTITION BY ano_eje, destination) AS received FROM flows) AS f
LEFT JOIN flows AS back
    ON back.ano_eje = f.ano_eje AND back.origin = f.destination AND back.destination = f.origin
