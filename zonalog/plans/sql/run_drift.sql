WITH long AS (
    FROM personas_demo
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (estado, ocupacion, nivel_estudios, genero))
),
labels AS (SELECT demo_id, count(*) AS row_count FROM personas_demo GROUP BY demo_id),
overall AS (
    SELECT field_name, value, count(*) / (SELECT count(*) FROM personas_demo) AS share FROM long GROUP BY ALL
),
own AS (SELECT demo_id, field_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT labels.demo_id, overall.field_name, row_count, sum(abs(coalesce(n, 0) / row_count - share)) / 2 AS distance
FROM (labels JOIN overall ON true)
LEFT JOIN own
    ON own.demo_id IS NOT DISTINCT FROM labels.demo_id
    AND own.field_name = overall.field_name
    AND own.value IS NOT DISTINCT FROM overall.value
GROUP BY ALL
