-- The transfer report of the years that have a source.
SELECT r.*, coalesce(stamp, 'No disponible') AS fecha_actualizacion_archivo
FROM (${transfer_totals}) AS r
JOIN (${preferred_sources}) ON load_unit = ano_eje::VARCHAR
WHERE ano_eje BETWEEN 2020 AND 2027
