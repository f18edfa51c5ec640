SELECT
    ocupacion,
    count(*) AS records,
    CASE
        WHEN count(DISTINCT ingreso_mensual) > 1 AND count(DISTINCT edad) > 1 THEN corr(ingreso_mensual, edad)
    END AS corr_age,
    CASE
        WHEN count(DISTINCT ingreso_mensual) > 1 AND count(DISTINCT antiguedad_anos) > 1
        THEN corr(ingreso_mensual, antiguedad_anos)
    END AS corr_tenure,
    CASE
        WHEN count(DISTINCT antiguedad_anos) > 1 THEN regr_slope(ingreso_mensual, antiguedad_anos)
    END AS income_per_year
FROM personas_demo
WHERE ingreso_mensual > 0 AND edad > 0 AND antiguedad_anos > 0
GROUP BY ocupacion
