-- Each project's latest status report.
SELECT *, count(*) OVER (PARTITION BY cui) AS reports
FROM (${status_reports})
QUALIFY row_number() OVER (PARTITION BY cui
                           ORDER BY reported_at DESC, stage DESC, descripcion DESC NULLS LAST) = 1
