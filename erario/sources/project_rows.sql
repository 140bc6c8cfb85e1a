-- The ledger rows that are booked to an investment project.
SELECT *, trim(producto_proyecto) AS cui
FROM ledger
WHERE trim(tipo_act_proy_nombre) = 'PROYECTO'
  AND regexp_full_match(trim(producto_proyecto), '[0-9]{7}')
