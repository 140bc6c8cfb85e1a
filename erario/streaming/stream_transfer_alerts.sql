-- The goals that book the transfer against the agreement.
SELECT ano_eje, trim(sec_ejec) AS sec_ejec, trim(sec_func) AS sec_func, 'off_chain' AS alert
FROM (${transfer_rows})
WHERE cadena_completa = 0
UNION
SELECT ano_eje, trim(sec_ejec), trim(sec_func), 'other_funding'
FROM (${transfer_rows})
WHERE es_dyt = 0
