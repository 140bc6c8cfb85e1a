-- Counts of the watch-list's rows and codes.
SELECT count(*) AS row_count, count(*) - count(code) AS rows_without_code,
       count(DISTINCT code) AS distinct_codes,
       count(DISTINCT code) FILTER (code IN (SELECT producto_proyecto FROM ledger))
           AS codes_in_ledger
FROM (${watchlist_entries})
