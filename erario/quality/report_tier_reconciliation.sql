-- Every ledger row with a year, in one bucket of each focus report.
WITH placed AS (
    SELECT *,
           CASE WHEN nivel_gobierno IS DISTINCT FROM 'E' THEN 'not_national'
                WHEN sector_nombre IS NULL THEN 'no_sector'
                WHEN report = 'sector' AND sector_nombre = 'ENERGIA Y MINAS' THEN 'Detalle MINEM'
                WHEN report = 'sector' OR sector_nombre <> 'ECONOMIA Y FINANZAS'
                    THEN 'Ranking Sectores'
                WHEN pliego_nombre IS NULL THEN 'no_entity'
                WHEN contains(upper(pliego_nombre), 'NORMALIZACION PREVISIONAL') THEN 'Detalle ONP'
                ELSE 'Detalle Pliegos ECOFIN' END AS nivel_detalle
    FROM (SELECT *, unnest(['sector', 'agency']) AS report FROM ledger WHERE ano_eje IS NOT NULL)
),
buckets AS (
    SELECT report, ano_eje, nivel_detalle, count(*) AS ledger_rows, ${budget_and_spending}
    FROM placed GROUP BY ALL
)
SELECT report, ano_eje, nivel_detalle AS bucket, ledger_rows, coalesce(row_count, 0) AS report_rows,
       pim::DOUBLE AS pim, devengado::DOUBLE AS devengado
FROM buckets LEFT JOIN (${report_tier_counts}) USING (report, ano_eje, nivel_detalle)
