SELECT
    demo_id,
    id_persona,
    count(*) AS row_count,
    count(DISTINCT personas_demo) AS variants,
    count(DISTINCT (nombre, apellido)) AS distinct_names,
    CASE WHEN variants = 1 THEN 'replay' WHEN distinct_names = 1 THEN 'revision' ELSE 'collision' END AS kind
FROM personas_demo
WHERE demo_id IS NOT NULL AND id_persona IS NOT NULL
GROUP BY demo_id, id_persona
HAVING count(*) > 1
