-- Whether each year of the transfer report must be loaded again.
SELECT range::INT AS ano_eje, s.stamp AS source_stamp, l.stamp AS loaded_stamp,
       CASE WHEN source_name IS NULL THEN 'no_source' WHEN s.stamp = l.stamp THEN 'skip'
            ELSE 'reload' END AS decision,
       (SELECT count(*) FROM (${transfer_rows}) AS t WHERE t.ano_eje = range) AS transfer_rows
FROM range(2020, 2028)
LEFT JOIN (${preferred_sources}) AS s ON s.load_unit = range::VARCHAR
LEFT JOIN (${last_loads}) AS l ON l.load_unit = range::VARCHAR AND job_name = 'transfers'
