-- Each unit's budget increases and cuts over its goals.
WITH goals AS (
    SELECT sec_ejec, ano_eje, trim(sec_func) AS goal, sum(coalesce(monto_pia, 0)) AS opening,
           sum(coalesce(monto_pim, 0)) AS modified
    FROM (${unit_rows})
    GROUP BY ALL
)
SELECT sec_ejec, ano_eje, sum(opening)::DOUBLE AS pia, sum(modified)::DOUBLE AS pim,
       sum(greatest(modified - opening, 0))::DOUBLE AS increases,
       sum(greatest(opening - modified, 0))::DOUBLE AS cuts, least(increases, cuts) AS reallocated,
       count(*) FILTER (opening = 0 AND modified > 0) AS new_goals
FROM goals
GROUP BY sec_ejec, ano_eje
