-- What each department was sent, beside what it budgeted and spent.
WITH sending AS (
    SELECT ano_eje, ${zero_stripped(departamento_meta)} AS department, sum(monto_devengado) AS sent
    FROM ledger
    WHERE nivel_gobierno = 'E' AND sector_nombre = 'ENERGIA Y MINAS'
      AND list_transform([actividad_accion_obra, tipo_transaccion, generica, subgenerica,
                          subgenerica_det, especifica, especifica_det],
                         lambda code: ${zero_stripped(code)})
          IS NOT DISTINCT FROM ['5001254', '2', '4', '1', '3', '1', '2']
    GROUP BY ALL
),
receiving AS (
    SELECT ano_eje, ${zero_stripped(departamento_ejecutora)} AS department, ${budget_and_spending}
    FROM (${transfer_rows})
    WHERE es_dyt = 1
    GROUP BY ALL
),
sides AS (
    SELECT ano_eje, department, coalesce(sent, 0) AS sent, coalesce(pim, 0) AS budgeted,
           coalesce(devengado, 0) AS spent
    FROM sending FULL JOIN receiving USING (ano_eje, department)
    WHERE ano_eje IS NOT NULL AND department IS NOT NULL
)
SELECT s.ano_eje, s.department, s.sent::DOUBLE AS sent, s.sent::DOUBLE / 200000 AS grants,
       s.budgeted::DOUBLE AS budgeted, s.spent::DOUBLE AS spent,
       (s.budgeted - s.sent)::DOUBLE AS excess, (p.budgeted - p.spent)::DOUBLE AS previous_unspent
FROM sides AS s LEFT JOIN sides AS p ON p.department = s.department AND p.ano_eje = s.ano_eje - 1
