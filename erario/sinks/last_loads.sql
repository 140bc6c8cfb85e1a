-- Each job's last successful load of each year or dataset.
SELECT *, strftime(last_modified - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS stamp
FROM load_log
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY job_name, load_unit ORDER BY run_id DESC) = 1
