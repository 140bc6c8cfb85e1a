-- The codes booked in place of the agreed ones.
WITH checks AS (
    SELECT ano_eje, ${zero_stripped(pliego)} AS pliego, monto_pim, monto_devengado,
           unnest(['programa_ppto', 'producto_proyecto', 'actividad_accion_obra', 'funcion',
                   'division_funcional', 'grupo_funcional']) AS chain_column,
           unnest([programa_ppto, producto_proyecto, actividad_accion_obra, funcion,
                   division_funcional, grupo_funcional]) AS booked,
           unnest(['9001', '3999999', '5000001', '3', '4', '5']) AS agreed_code
    FROM (${transfer_rows})
)
SELECT ano_eje, pliego, chain_column, ${zero_stripped(booked)} AS found_code, agreed_code,
       count(*) AS row_count, sum(coalesce(monto_pim, 0))::DOUBLE AS pim,
       sum(coalesce(monto_devengado, 0))::DOUBLE AS devengado
FROM checks
WHERE found_code IS DISTINCT FROM agreed_code
GROUP BY ALL
