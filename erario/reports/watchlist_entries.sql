-- The watch-list's rows with their codes as text.
SELECT actividad, if(isfinite(proyecto), trunc(proyecto)::HUGEINT::VARCHAR, NULL) AS code
FROM watchlist
