-- The transfer report of every year, without stamps.
SELECT * EXCLUDE (monto_pia, monto_pim, monto_certificado, monto_comprometido_anual,
                  monto_comprometido, monto_devengado, monto_girado),
       ${measure_totals}
FROM (
    SELECT ano_eje, ${label(pliego)} AS gore, departamento_ejecutora_nombre AS departamento,
           trim(sec_ejec) AS sec_ejec, ${label(ejecutora)} AS ejecutora,
           ${label(programa_ppto)} AS categoria_pptal, ${label(producto_proyecto)} AS producto,
           ${label(actividad_accion_obra)} AS actividad, ${label(funcion)} AS funcion,
           ${label(division_funcional)} AS division_funcional,
           ${label(grupo_funcional)} AS grupo_funcional, trim(sec_func) AS sec_func,
           trim(meta) AS meta, trim(finalidad) AS finalidad, meta_nombre,
           ${label(fuente_financiamiento)} AS fuente_financiamiento, trim(rubro) AS rubro,
           rubro_nombre, ${classifier_labels}, cadena_completa, es_dyt,
           coalesce(mes_eje, 0) AS mes_eje, ${month_name(mes_eje)} AS mes, COLUMNS('^monto_')
    FROM (${transfer_rows})
)
GROUP BY ALL
