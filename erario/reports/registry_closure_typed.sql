-- Closure records as typed values.
WITH typed AS (
    SELECT ${registry_cui} AS cui,
           ${number(monto_viable)}::DOUBLE AS monto_viable,
           ${number(costo_actualizado)}::DOUBLE AS costo_actualizado,
           ${number(deven_acumulado)}::DOUBLE AS deven_acumulado,
           ${number(beneficiario)}::DOUBLE AS beneficiario,
           ${number(latitud)}::DOUBLE AS latitud,
           ${number(longitud)}::DOUBLE AS longitud,
           ${time(fec_cierre)}::DATE AS fec_cierre,
           ${time(inicio_ejec_fisica)}::DATE AS inicio_ejec_fisica,
           ${time(culmina_ejec_fisica)}::DATE AS culmina_ejec_fisica,
           try_strptime(regexp_extract(trim(COLUMNS('^(primer|ultimo)_devengado')),
                                       '^(\d{6})(\.0+)?$', 1), '%Y%m')::DATE,
           CASE upper(trim(culminada)) WHEN 'SI' THEN true WHEN 'SÍ' THEN true WHEN 'NO' THEN false
           END AS culminada,
           ubigeo,
           len(list_filter(
               [c.monto_viable, c.costo_actualizado, c.deven_acumulado, c.beneficiario, c.latitud,
                c.longitud, c.fec_cierre, c.inicio_ejec_fisica, c.culmina_ejec_fisica,
                c.primer_devengado, c.ultimo_devengado, c.culminada],
               lambda value: trim(value) <> '')) AS filled
    FROM registry_closure AS c
    WHERE cui IS NOT NULL
)
SELECT * EXCLUDE (filled) REPLACE (
           if(latitud = 0 AND longitud = 0, NULL, latitud) AS latitud,
           if(latitud = 0 AND longitud = 0, NULL, longitud) AS longitud),
       (culmina_ejec_fisica - inicio_ejec_fisica)::INT AS works_days,
       (filled - list_count([monto_viable, costo_actualizado, deven_acumulado, beneficiario,
                             typed.latitud, typed.longitud])
               - list_count([fec_cierre, inicio_ejec_fisica, culmina_ejec_fisica, primer_devengado,
                             ultimo_devengado])
               - list_count([culminada]))::INT AS unreadable
FROM typed
