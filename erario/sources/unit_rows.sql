-- The ledger rows that have a year and an executing unit.
SELECT * REPLACE (trim(sec_ejec) AS sec_ejec)
FROM ledger
WHERE trim(sec_ejec) <> '' AND ano_eje IS NOT NULL
