-- The energy sector's project rows, with the code and entity that their labels begin with.
SELECT ano_eje, left(${label(pliego)}, 3) AS entity, left(${label(producto_proyecto)}, 7) AS cui,
       monto_pim, monto_devengado
FROM ledger
WHERE nivel_gobierno = 'E' AND sector_nombre = 'ENERGIA Y MINAS'
  AND tipo_act_proy_nombre = 'PROYECTO' AND regexp_full_match(cui, '[0-9]{7}')
