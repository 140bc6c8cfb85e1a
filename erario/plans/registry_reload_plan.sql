-- Whether each registry extract must be made again, if only that of closures is missing.
WITH loads AS (SELECT * FROM (${last_loads}) WHERE job_name = 'registry'),
latest AS (SELECT cohort_hash FROM loads ORDER BY run_id DESC, load_unit LIMIT 1),
reasons AS (
    SELECT load_unit AS dataset, source_name,
           CASE WHEN run_id IS NULL THEN 'never_loaded'
                WHEN s.last_modified IS NULL THEN 'unknown_version'
                WHEN s.last_modified IS DISTINCT FROM loads.last_modified THEN 'version_changed'
                WHEN (cohort_hash = (FROM latest)) IS NOT TRUE THEN 'cohort_changed'
                WHEN load_unit = 'cierre' THEN 'output_missing'
                ELSE 'unchanged' END AS reason
    FROM (${preferred_sources}) AS s LEFT JOIN loads USING (load_unit)
    WHERE NOT regexp_full_match(load_unit, '[0-9]{4}')
)
SELECT dataset, reason, reason <> 'unchanged' AS reload, count(file_id) AS file_count,
       coalesce(sum(octet_length(csv_bytes)), 0)::BIGINT AS byte_count
FROM reasons LEFT JOIN registry_files USING (source_name)
GROUP BY ALL
