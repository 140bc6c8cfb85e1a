-- Accrued spending with months as columns.
SELECT ano_eje, trim(pliego) AS pliego, trim(rubro) AS rubro, trim(generica) AS generica,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 1), 0)::DOUBLE AS mes_01,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 2), 0)::DOUBLE AS mes_02,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 3), 0)::DOUBLE AS mes_03,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 4), 0)::DOUBLE AS mes_04,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 5), 0)::DOUBLE AS mes_05,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 6), 0)::DOUBLE AS mes_06,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 7), 0)::DOUBLE AS mes_07,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 8), 0)::DOUBLE AS mes_08,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 9), 0)::DOUBLE AS mes_09,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 10), 0)::DOUBLE AS mes_10,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 11), 0)::DOUBLE AS mes_11,
       coalesce(sum(monto_devengado) FILTER (mes_eje = 12), 0)::DOUBLE AS mes_12,
       coalesce(sum(monto_devengado) FILTER (coalesce(mes_eje, 0) NOT BETWEEN 1 AND 12), 0)::DOUBLE
           AS sin_mes,
       coalesce(sum(monto_devengado), 0)::DOUBLE AS total,
       if(total > 0, mes_12 / total, NULL) AS december_share
FROM ledger
GROUP BY 1, 2, 3, 4
