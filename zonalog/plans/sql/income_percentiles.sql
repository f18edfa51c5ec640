WITH states AS (
    SELECT estado, count(*) AS incomes, list(ingreso_mensual ORDER BY ingreso_mensual) AS sorted
    FROM personas_demo
    WHERE ingreso_mensual > 0
    GROUP BY estado
)
SELECT
    estado,
    incomes,
    sorted[1] AS lowest,
    sorted[(incomes * 10 + 99) // 100] AS p10,
    sorted[(incomes * 50 + 99) // 100] AS p50,
    sorted[(incomes * 90 + 99) // 100] AS p90,
    sorted[(incomes * 99 + 99) // 100] AS p99,
    sorted[incomes] AS highest
FROM states
