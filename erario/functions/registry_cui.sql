-- The project code in a registry key.
nullif(regexp_extract(trim(codigo_unico), '^([0-9]{7})(\.0+)?$', 1), '')
