-- History as exported on 15 January 2027, with its dimensions as text.
WITH exported AS (
    SELECT coalesce(COLUMNS(* EXCLUDE (pia, pim, certificado, comp_anual, comprometido, devengado,
                                       girado, stamp))::VARCHAR, ''),
           pia, pim, certificado, comp_anual, comprometido, devengado, girado,
           stamp AS fecha_actualizacion_archivo
    FROM (${valid_history}) AS stored
    WHERE stored.ano_eje <= 2025
)
SELECT * REPLACE (if(report = 'agency', finalidad, NULL) AS finalidad,
                  if(report = 'agency', fecha, NULL) AS fecha)
FROM exported
