-- The energy sector in detail beside the other national sectors.
SELECT * EXCLUDE (girado)
FROM (
    SELECT 'Detalle MINEM' AS nivel_detalle, sector_nombre, pliego, ejecutora, tipo_act_proy_nombre,
           generica, fuente_financiamiento, rubro, rubro_nombre, producto_proyecto,
           actividad_accion_obra, actividad_accion_obra_nombre, programa_ppto, sec_func,
           clasificador, ano_eje, mes_eje, mes, ${measure_totals}
    FROM (${report_labels})
    WHERE nivel_gobierno = 'E' AND sector_nombre = 'ENERGIA Y MINAS'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Ranking Sectores' AS nivel_detalle, sector_nombre, tipo_act_proy_nombre, ano_eje,
           ${measure_totals}
    FROM ledger
    WHERE nivel_gobierno = 'E' AND sector_nombre <> 'ENERGIA Y MINAS'
    GROUP BY ALL
)
