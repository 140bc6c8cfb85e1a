-- Every ledger row with its labels.
SELECT ano_eje, mes_eje, mes, fecha, nivel_gobierno, sector_nombre, pliego, sec_ejec, ejecutora,
       sec_func, programa_ppto, producto_proyecto, fuente_financiamiento,
       ${zero_stripped(rubro)} AS rubro, ${zero_stripped(finalidad)} AS finalidad, generica,
       clasificador, COLUMNS('^monto_')
FROM (${report_labels})
