-- Text as a local date and time.
try_strptime(regexp_extract(trim($1), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
