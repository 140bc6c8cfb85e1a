-- The rows that history gains on 1 February 2027.
SELECT r.*, coalesce(stamp, '') AS fecha_actualizacion_archivo
FROM (${both_focus_reports}) AS r
JOIN (${preferred_sources}) ON load_unit = ano_eje::VARCHAR
WHERE ano_eje IN (SELECT ano_eje FROM (${history_load_plan}) WHERE decision = 'load')
