-- The budget lines of watch-listed projects that donations and transfers fund.
SELECT COLUMNS(lambda c: c <> 'mes_eje' AND NOT starts_with(c, 'monto_')),
       max(monto_pim) AS budget, sum(monto_devengado) AS accrued
FROM ledger
SEMI JOIN (${watchlist_entries}) ON code = producto_proyecto
WHERE trim(rubro) = '13'
GROUP BY ALL
