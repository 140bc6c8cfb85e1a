-- Watch-list execution of the closed years that have a source.
FROM (${watchlist_execution})
WHERE ano_eje BETWEEN 2021 AND 2025 AND ano_eje::VARCHAR IN (SELECT load_unit FROM source_manifest)
