-- The spans of years in which each code kept a name.
WITH seen AS (
    SELECT ano_eje,
           unnest(['pliego', 'sec_ejec', 'programa_ppto', 'producto_proyecto']) AS code_kind,
           trim(unnest([pliego, sec_ejec, programa_ppto, producto_proyecto])) AS code,
           trim(unnest([pliego_nombre, ejecutora_nombre, programa_ppto_nombre,
                        producto_proyecto_nombre])) AS code_name
    FROM ledger
),
yearly AS (
    SELECT code_kind, code, ano_eje, code_name
    FROM seen
    WHERE ano_eje IS NOT NULL AND code <> '' AND code_name <> ''
    GROUP BY code_kind, code, ano_eje, code_name
    QUALIFY row_number() OVER (PARTITION BY code_kind, code, ano_eje
                               ORDER BY count(*) DESC, code_name) = 1
),
islands AS (
    SELECT *, ano_eje = max(ano_eje) OVER (PARTITION BY code_kind, code) AS is_last,
           row_number() OVER (PARTITION BY code_kind, code ORDER BY ano_eje)
           - row_number() OVER (PARTITION BY code_kind, code, code_name ORDER BY ano_eje) AS island
    FROM yearly
)
SELECT code_kind, code, min(ano_eje) AS from_year, max(ano_eje) AS to_year, code_name,
       bool_or(is_last) AS is_current
FROM islands
GROUP BY code_kind, code, code_name, island
