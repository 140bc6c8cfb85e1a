-- The regions' bookings of the earmarked transfer, with their two flags.
SELECT *,
       ([${zero_stripped(programa_ppto)}, ${zero_stripped(producto_proyecto)},
         ${zero_stripped(actividad_accion_obra)}, ${zero_stripped(funcion)},
         ${zero_stripped(division_funcional)}, ${zero_stripped(grupo_funcional)}]
        IS NOT DISTINCT FROM ['9001', '3999999', '5000001', '3', '4', '5'])::INT AS cadena_completa,
       (${zero_stripped(rubro)} IS NOT DISTINCT FROM '13')::INT AS es_dyt
FROM ledger
WHERE trim(nivel_gobierno) = 'R' AND ${zero_stripped(finalidad)} = '44672'
