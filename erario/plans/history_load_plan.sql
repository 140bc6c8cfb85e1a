-- What a history load on 1 February 2027 decides for each year.
WITH counts AS (
    SELECT range::INT AS year,
           count(*) FILTER (sector_nombre = 'ENERGIA Y MINAS') AS sector_detail_rows,
           count(*) FILTER (sector_nombre = 'ECONOMIA Y FINANZAS'
                            AND contains(upper(pliego_nombre), 'NORMALIZACION PREVISIONAL'))
               AS agency_detail_rows
    FROM range(2020, 2028) LEFT JOIN ledger ON ano_eje = range AND nivel_gobierno = 'E'
    GROUP BY ALL
)
SELECT year AS ano_eje,
       CASE WHEN year::VARCHAR IN (SELECT load_unit FROM (${last_loads}) WHERE job_name = 'history')
                THEN 'logged'
            WHEN year > 2026 THEN 'open'
            WHEN year::VARCHAR NOT IN (SELECT load_unit FROM source_manifest) THEN 'no_source'
            WHEN sector_detail_rows = 0 OR agency_detail_rows = 0 THEN 'no_detail'
            ELSE 'load' END AS decision,
       sector_detail_rows, agency_detail_rows
FROM counts
