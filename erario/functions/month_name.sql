-- A month's short name.
CASE WHEN $1 BETWEEN 1 AND 12
     THEN ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Set', 'Oct', 'Nov', 'Dic'][$1]
     ELSE 'Sin mes' END
