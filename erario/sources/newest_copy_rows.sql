-- The rows of each republished year's newest copy, with its stamp.
SELECT *, strftime(last_modified - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS stamp
FROM ledger_reissues
WHERE ano_eje IS NOT NULL
QUALIFY last_modified = max(last_modified) OVER (PARTITION BY ano_eje)
