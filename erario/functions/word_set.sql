-- The distinct upper-cased words of a text.
list_distinct(regexp_extract_all(upper($1), '[\p{L}\p{Nd}]+'))
