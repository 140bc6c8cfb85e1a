-- Both focus reports as rebuilt on 15 January 2027.
WITH years AS (
    SELECT * FROM (${open_year_plan}) WHERE as_of = '2027-01-15' AND rebuild AND stamp IS NOT NULL
)
SELECT *, (SELECT arg_max(stamp, ano_eje) FROM years) AS fecha_actualizacion_archivo
FROM (${both_focus_reports})
WHERE ano_eje IN (SELECT ano_eje FROM years)
