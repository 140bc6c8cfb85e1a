-- A code without padding and leading zeros.
nullif(ltrim(trim($1), '0'), '')
