-- The columns in which a project's detail rows disagree.
SELECT ${registry_cui} AS cui, column_name, count(DISTINCT trim(value)) AS distinct_values,
       min(trim(value)) AS smallest, max(trim(value)) AS greatest
FROM registry_detail UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (codigo_unico))))
WHERE cui IS NOT NULL AND trim(value) <> ''
GROUP BY ALL
HAVING distinct_values > 1
