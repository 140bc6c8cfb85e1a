-- The source chosen for each year, and its landed size.
SELECT range::INT AS file_year,
       (SELECT count(*) FROM source_manifest WHERE load_unit = range::VARCHAR) AS candidates,
       source_name, if(source_name IS NULL, NULL, coalesce(stamp, 'No disponible')) AS stamp,
       count(file_id) AS file_count, coalesce(sum(octet_length(csv_bytes)), 0)::BIGINT AS byte_count
FROM range(2020, 2029)
LEFT JOIN (${preferred_sources}) AS s ON load_unit = range::VARCHAR
LEFT JOIN ledger_files USING (source_name)
GROUP BY range, source_name, s.stamp
