WITH routed AS (
    SELECT *, (id_persona % 5 + 9) % 5 + 1 AS n, id_persona BETWEEN -2147483648 AND 2147483647 AS fits
    FROM person_outbox
)
SELECT
    'datos-usuarios-zona' || n AS topic,
    count(id_persona) AS sent,
    count(*) FILTER (fits) AS archived,
    count(*) FILTER (NOT fits) AS rejected,
    count(*) FILTER (fits) AS counted,
    avg(ingreso_mensual) FILTER (fits AND isfinite(ingreso_mensual)) AS archived_mean_income
FROM range(1, 6) AS zones(n)
LEFT JOIN routed USING (n)
GROUP BY n
