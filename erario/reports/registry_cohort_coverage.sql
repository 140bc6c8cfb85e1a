-- The rows that each registry table has of each active project.
WITH keys AS (
    SELECT codigo_unico, 1 AS dataset FROM registry_detail
    UNION ALL SELECT codigo_unico, 2 FROM registry_followup
    UNION ALL SELECT codigo_unico, 3 FROM registry_status
    UNION ALL SELECT codigo_unico, 4 FROM registry_components
    UNION ALL SELECT codigo_unico, 5 FROM registry_closure
)
SELECT cui, count(*) FILTER (dataset = 1) AS detail_rows,
       count(*) FILTER (dataset = 2) AS followup_rows, count(*) FILTER (dataset = 3) AS status_rows,
       count(*) FILTER (dataset = 4) AS component_rows,
       count(*) FILTER (dataset = 5) AS closure_rows,
       count(DISTINCT codigo_unico) AS key_spellings, count(DISTINCT dataset)::INT AS datasets_found
FROM (${active_project_cohort})
LEFT JOIN keys ON cui = ${registry_cui}
GROUP BY cui
