-- Watch-listed codes without a row of donations and transfers in a period.
WITH wanted AS (
    SELECT DISTINCT code, unnest(['2026', '2021-2025']) AS period
    FROM (${watchlist_entries})
    WHERE code IS NOT NULL
)
SELECT period, code, if(count(ano_eje) > 0, 'other_funding', 'absent') AS reason
FROM wanted
LEFT JOIN ledger
    ON producto_proyecto = code AND ano_eje BETWEEN left(period, 4)::INT AND right(period, 4)::INT
GROUP BY period, code
HAVING count(*) FILTER (trim(rubro) = '13') = 0
