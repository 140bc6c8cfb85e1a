-- Text as a plain decimal number.
try_cast(regexp_extract(trim($1), '^-?[0-9]{1,18}(\.[0-9]+)?$') AS DECIMAL(28, 10))
