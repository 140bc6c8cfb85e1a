-- The size and hash of each year's cohort.
WITH wanted AS (SELECT range::INT AS ano_eje, unnest(['016', 'TODOS']) AS entities
                FROM range(2020, 2028)),
active AS (
    SELECT ano_eje, entities, cui
    FROM wanted JOIN (${sector_project_rows}) USING (ano_eje)
    WHERE entities IN ('TODOS', entity)
    GROUP BY ALL
    HAVING sum(monto_pim) > 0 OR sum(monto_devengado) > 0
)
SELECT ano_eje, entities, count(cui) AS cohort_size,
       md5(string_agg(cui, ',' ORDER BY cui)) AS cohort_hash
FROM wanted LEFT JOIN active USING (ano_eje, entities)
GROUP BY ALL
