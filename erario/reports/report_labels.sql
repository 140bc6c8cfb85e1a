-- Ledger rows with the focus reports' labels in place of their codes.
SELECT * EXCLUDE (generica) REPLACE (
           ${label(pliego)} AS pliego,
           ${label(ejecutora)} AS ejecutora,
           ${label(programa_ppto)} AS programa_ppto,
           ${label(fuente_financiamiento)} AS fuente_financiamiento,
           if(trim(tipo_act_proy_nombre) = 'PROYECTO', ${label(producto_proyecto)}, NULL)
               AS producto_proyecto),
       ${classifier_labels},
       ${month_name(mes_eje)} AS mes,
       try(make_date(ano_eje, mes_eje, 1)) AS fecha
FROM ledger
