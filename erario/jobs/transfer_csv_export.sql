-- The refreshed transfer report with its dimensions as text, numbered by runs of its sort columns.
WITH sorted AS (
    SELECT row_number() OVER (ORDER BY r.ano_eje, r.gore, r.ejecutora, r.meta, r.mes_eje) AS place,
           coalesce(COLUMNS(* EXCLUDE (pia, pim, certificado, comp_anual, comprometido, devengado,
                                       girado, fecha_actualizacion_archivo))::VARCHAR, ''),
           pia, pim, certificado, comp_anual, comprometido, devengado, girado,
           fecha_actualizacion_archivo
    FROM (${regional_transfer_refresh}) AS r
),
marked AS (
    SELECT *, [ano_eje, gore, ejecutora, meta, mes_eje] IS DISTINCT FROM
              lag([ano_eje, gore, ejecutora, meta, mes_eje]) OVER (ORDER BY place) AS opens
    FROM sorted
)
SELECT (sum(opens::INT) OVER (ORDER BY place))::BIGINT AS block_no, * EXCLUDE (place, opens)
FROM marked
