-- Watch-list execution of every year, by the published ledger columns that the report shows.
SELECT ano_eje, nivel_gobierno, nivel_gobierno_nombre, sector, sector_nombre, pliego, pliego_nombre,
       sec_ejec, ejecutora, ejecutora_nombre, departamento_ejecutora, departamento_ejecutora_nombre,
       provincia_ejecutora, provincia_ejecutora_nombre,
       distrito_ejecutora, distrito_ejecutora_nombre,
       programa_ppto, programa_ppto_nombre, tipo_act_proy, tipo_act_proy_nombre,
       producto_proyecto, producto_proyecto_nombre,
       actividad_accion_obra, actividad_accion_obra_nombre,
       departamento_meta, departamento_meta_nombre, rubro, rubro_nombre,
       sum(budget)::DOUBLE AS monto_pim, sum(accrued)::DOUBLE AS monto_devengado
FROM (${watchlist_lines})
GROUP BY ALL
