-- The open years of five run dates, and whether each run rebuilds the reports.
WITH dates AS (
    SELECT unnest(['2026-12-31', '2027-01-15', '2027-02-01', '2028-01-10', '2028-02-01'])::DATE
        AS as_of
),
years AS (SELECT as_of, unnest(range(2026, year(as_of) + 1))::INT AS ano_eje FROM dates),
summaries AS (SELECT * FROM load_log WHERE job_name = 'summary' AND outcome = 'ok'),
last_run AS (SELECT * FROM summaries WHERE run_id = (SELECT max(run_id) FROM summaries)),
states AS (
    SELECT as_of, ano_eje,
           CASE WHEN s.source_name IS NULL AND month(as_of) = 1 AND ano_eje = year(as_of)
                    THEN 'unpublished'
                WHEN s.last_modified IS NULL THEN 'unknown'
                WHEN r.last_modified IS NULL OR s.last_modified > r.last_modified THEN 'new'
                ELSE 'unchanged' END AS state,
           state IN ('new', 'unchanged') AS is_read,
           greatest(s.last_modified, r.last_modified) - INTERVAL 5 HOUR AS local_version
    FROM years
    LEFT JOIN (${preferred_sources}) AS s ON s.load_unit = ano_eje::VARCHAR AND priority = 1
    LEFT JOIN last_run AS r ON r.load_unit = ano_eje::VARCHAR
    WHERE ano_eje >= year(as_of - INTERVAL 1 MONTH)
       OR ano_eje::VARCHAR NOT IN (SELECT load_unit FROM (${last_loads}) WHERE job_name = 'history')
),
runs AS (
    SELECT as_of,
           NOT bool_or(state = 'unknown') AND (
               bool_or(state = 'new')
               OR list(ano_eje::VARCHAR ORDER BY ano_eje) FILTER (is_read)
                  IS DISTINCT FROM (SELECT list(load_unit ORDER BY load_unit) FROM last_run)
           ) AS rebuild
    FROM states
    GROUP BY as_of
)
SELECT as_of, ano_eje, state,
       if(is_read, strftime(local_version, '%Y-%m-%d %H:%M:%S'), NULL) AS stamp, rebuild,
       (SELECT count(*) FROM ledger WHERE ledger.ano_eje = states.ano_eje) AS ledger_rows
FROM states JOIN runs USING (as_of)
