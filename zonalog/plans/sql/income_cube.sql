SELECT
    grouping(zona, estado, ocupacion)::INT AS rolled_up,
    zona,
    estado,
    ocupacion,
    count(*) AS records,
    count(id_persona) AS total_personas,
    count(*) FILTER (activo) AS active_records,
    sum(ingreso_mensual * 100)::DOUBLE / count(ingreso_mensual) / 100 AS promedio_ingreso
FROM personas_demo
GROUP BY CUBE (zona, estado, ocupacion)
HAVING count(*) > 0
