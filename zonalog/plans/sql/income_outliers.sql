WITH groups AS (
    SELECT estado, ocupacion, list(ingreso_mensual ORDER BY ingreso_mensual) AS incomes
    FROM personas_demo
    WHERE ingreso_mensual IS NOT NULL
    GROUP BY ALL
),
quartiles AS (
    SELECT estado, ocupacion, incomes[(len(incomes) + 3) // 4] AS q1, incomes[(3 * len(incomes) + 3) // 4] AS q3
    FROM groups
)
SELECT
    demo_id, id_persona, p.estado, p.ocupacion, ingreso_mensual, q1, q3,
    CASE WHEN ingreso_mensual < q1 THEN 'low' ELSE 'high' END AS side
FROM personas_demo AS p
JOIN quartiles AS q ON p.estado IS NOT DISTINCT FROM q.estado AND p.ocupacion IS NOT DISTINCT FROM q.ocupacion
WHERE ingreso_mensual NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
