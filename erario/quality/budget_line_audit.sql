-- Counts of suspect budget lines per year and unit.
WITH lines AS (
    SELECT COLUMNS(lambda c: c <> 'mes_eje' AND NOT starts_with(c, 'monto_')),
           ${budget_and_spending}, sum(coalesce(monto_girado, 0)) AS girado,
           max(coalesce(monto_pim, 0)) AS greatest_pim,
           count(*) - count(DISTINCT ledger) AS repeats
    FROM ledger
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec, count(*) AS line_count,
       count(*) FILTER (pim <> greatest_pim) AS restated_lines,
       count(*) FILTER (devengado > greatest_pim) AS overspent_lines,
       count(*) FILTER (girado > devengado) AS overpaid_lines,
       sum(repeats)::BIGINT AS repeated_rows,
       sum(pim)::DOUBLE AS pim_summed, sum(greatest_pim)::DOUBLE AS pim_line_max
FROM lines
GROUP BY ALL
