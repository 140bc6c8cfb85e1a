-- The pension office in detail, its siblings by unit and the other national sectors by year.
SELECT 'Detalle ONP' AS nivel_detalle, sector_nombre, pliego, ejecutora, tipo_act_proy_nombre,
       generica, fuente_financiamiento, rubro, rubro_nombre, finalidad, producto_proyecto,
       actividad_accion_obra, actividad_accion_obra_nombre, programa_ppto, sec_func, clasificador,
       ano_eje, mes_eje, mes, fecha, ${measure_totals}
FROM (${report_labels})
WHERE nivel_gobierno = 'E' AND sector_nombre = 'ECONOMIA Y FINANZAS'
  AND contains(upper(pliego_nombre), 'NORMALIZACION PREVISIONAL')
GROUP BY ALL
UNION ALL BY NAME
SELECT 'Detalle Pliegos ECOFIN' AS nivel_detalle,
       * EXCLUDE (pliego_nombre, ejecutora_nombre) REPLACE (
           trim(pliego) || '. ' || pliego_nombre AS pliego,
           trim(ejecutora) || '. ' || ejecutora_nombre AS ejecutora)
FROM (
    SELECT sector_nombre, ano_eje, pliego, pliego_nombre, ejecutora, ejecutora_nombre,
           ${measure_totals}
    FROM ledger
    WHERE nivel_gobierno = 'E' AND sector_nombre = 'ECONOMIA Y FINANZAS'
      AND NOT contains(upper(pliego_nombre), 'NORMALIZACION PREVISIONAL')
    GROUP BY ALL
)
UNION ALL BY NAME
SELECT 'Ranking Sectores' AS nivel_detalle, sector_nombre, ano_eje, ${measure_totals}
FROM ledger
WHERE nivel_gobierno = 'E' AND sector_nombre <> 'ECONOMIA Y FINANZAS'
GROUP BY ALL
