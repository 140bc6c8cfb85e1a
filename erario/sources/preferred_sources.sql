-- The source to read for each year or dataset, with its stamp.
SELECT *, strftime(last_modified - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS stamp
FROM source_manifest
QUALIFY row_number() OVER (PARTITION BY load_unit ORDER BY priority, source_name) = 1
