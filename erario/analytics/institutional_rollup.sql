-- Totals at each node of the institutional hierarchy.
SELECT ano_eje, depth,
       if(depth >= 1, nullif(trim(nivel_gobierno), ''), NULL) AS nivel_gobierno,
       if(depth >= 2, nullif(trim(sector), ''), NULL) AS sector,
       if(depth >= 3, nullif(trim(pliego), ''), NULL) AS pliego,
       if(depth >= 4, nullif(trim(sec_ejec), ''), NULL) AS sec_ejec,
       count(*) AS row_count,
       count(DISTINCT trim(producto_proyecto)) FILTER (
           trim(tipo_act_proy_nombre) = 'PROYECTO'
           AND regexp_full_match(trim(producto_proyecto), '[0-9]{7}')) AS projects,
       ${measure_totals}
FROM (SELECT *, unnest(range(5))::INT AS depth FROM ledger)
GROUP BY 1, 2, 3, 4, 5, 6
