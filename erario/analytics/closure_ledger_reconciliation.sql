-- Closed projects' declared spending against the ledger.
WITH closed AS (
    SELECT ${registry_cui} AS cui, max(${time(fec_cierre)})::DATE AS closed_on,
           max(${number(deven_acumulado)}) AS stated
    FROM registry_closure
    WHERE cui IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT closed.*, sum(coalesce(monto_devengado, 0)) FILTER (p.cui IS NOT NULL) AS booked,
           sum(monto_devengado) FILTER (try(make_date(ano_eje, mes_eje, 1)) > closed_on) AS late
    FROM closed LEFT JOIN (${project_rows}) AS p ON p.cui = closed.cui
    GROUP BY ALL
)
SELECT cui, closed_on, stated::DOUBLE AS declared, booked::DOUBLE AS accrued,
       if(closed_on IS NULL, NULL, coalesce(late, 0))::DOUBLE AS accrued_after_closure,
       CASE WHEN booked IS NULL THEN 'not_in_ledger'
            WHEN stated IS NULL THEN 'not_declared'
            WHEN abs(stated - booked::DECIMAL(28, 10)) <= 1 THEN 'agrees'
            WHEN stated > booked THEN 'declared_higher'
            ELSE 'ledger_higher' END AS verdict
FROM compared
