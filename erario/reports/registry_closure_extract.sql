-- The closure records of the active projects.
SELECT *, coalesce((SELECT stamp FROM (${preferred_sources}) WHERE load_unit = 'cierre'), '')
              AS fecha_actualizacion_archivo
FROM registry_closure
WHERE ${registry_cui} IN (SELECT cui FROM (${active_project_cohort}))
