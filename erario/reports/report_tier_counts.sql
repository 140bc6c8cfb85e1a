-- The rows of each report, tier and known year.
SELECT report, nivel_detalle, ano_eje, count(*) AS row_count
FROM (${both_focus_reports})
WHERE ano_eje IS NOT NULL
GROUP BY ALL
