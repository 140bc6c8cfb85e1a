-- Both focus reports of every year that history would accept once it is closed.
SELECT r.*, coalesce(stamp, '') AS stamp
FROM (${both_focus_reports}) AS r
JOIN (${preferred_sources}) ON load_unit = ano_eje::VARCHAR
WHERE ano_eje >= 2020
QUALIFY bool_or(nivel_detalle = 'Detalle MINEM') OVER (PARTITION BY ano_eje)
    AND bool_or(nivel_detalle = 'Detalle ONP') OVER (PARTITION BY ano_eje)
