-- Watch-list execution of 2026 under the stamp of its daily source.
SELECT *, coalesce((SELECT stamp FROM (${preferred_sources})
                    WHERE load_unit = '2026' AND priority = 1), 'No disponible')
              AS fecha_actualizacion_archivo
FROM (${watchlist_execution})
WHERE ano_eje = 2026
