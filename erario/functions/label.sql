-- A code and its name as one label.
trim($1) || '. ' || $1_nombre
