-- Nulls, blanks, padding and distinct values in each text column and year.
SELECT ano_eje, column_name, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) FILTER (trim(value) = '') AS empty_values,
       count(*) FILTER (trim(value) NOT IN ('', value)) AS padded_values,
       count(DISTINCT value) AS distinct_values
FROM (SELECT COLUMNS(lambda c: c <> 'mes_eje' AND NOT starts_with(c, 'monto_')) FROM ledger)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ano_eje))))
GROUP BY ALL
