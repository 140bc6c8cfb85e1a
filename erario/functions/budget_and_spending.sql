-- Exact sums of budget and accrued spending, with nulls as zero.
sum(coalesce(monto_pim, 0)) AS pim, sum(coalesce(monto_devengado, 0)) AS devengado
