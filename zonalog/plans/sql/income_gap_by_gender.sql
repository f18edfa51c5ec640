SELECT
    ocupacion,
    nivel_estudios,
    count(*) FILTER (genero = 'M') AS men,
    count(*) FILTER (genero = 'F') AS women,
    (sum(ingreso_mensual * 100) FILTER (genero = 'M'))::DOUBLE / men / 100 AS men_mean,
    (sum(ingreso_mensual * 100) FILTER (genero = 'F'))::DOUBLE / women / 100 AS women_mean,
    women_mean / men_mean AS income_ratio
FROM personas_demo
WHERE genero IN ('M', 'F') AND ingreso_mensual > 0
GROUP BY ocupacion, nivel_estudios
