-- Ratios of current to approved cost.
WITH costs AS (
    SELECT ${registry_cui} AS cui, max(${number(monto_viable)}) AS approved,
           max(${number(costo_actualizado)}) AS latest, min(nullif(trim(funcion), '')) AS funcion,
           min(nullif(trim(des_modalidad), '')) AS des_modalidad
    FROM registry_detail
    WHERE cui IS NOT NULL
    GROUP BY ALL
),
kinds AS (
    SELECT funcion, des_modalidad, count(*) AS projects,
           count(*) FILTER (latest > 1.2 * approved) AS overruns,
           sum(latest)::DOUBLE / sum(approved) AS total_ratio,
           list_sort(list(latest::DOUBLE / approved)) AS ratios
    FROM costs
    WHERE approved > 0 AND latest IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (ratios), ratios[(projects + 1) // 2] AS median_ratio,
       ratios[(9 * projects + 9) // 10] AS p90_ratio
FROM kinds
