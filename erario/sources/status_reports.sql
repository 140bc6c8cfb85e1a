-- The status rows that have a project, a time and a stage.
SELECT ${registry_cui} AS cui, ${time(fecha_registro)} AS reported_at,
       upper(trim(etapa)) AS stage, descripcion
FROM registry_status
WHERE cui IS NOT NULL AND reported_at IS NOT NULL AND stage <> ''
