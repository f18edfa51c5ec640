WITH people AS (
    SELECT estado, demo_id, id_persona, max(ingreso_mensual) AS ingreso_mensual
    FROM personas_demo
    WHERE activo AND demo_id IS NOT NULL AND id_persona IS NOT NULL AND ingreso_mensual IS NOT NULL
    GROUP BY ALL
)
SELECT
    estado,
    row_number() OVER (PARTITION BY estado ORDER BY ingreso_mensual DESC, demo_id, id_persona)::INT AS place,
    demo_id,
    id_persona,
    ingreso_mensual
FROM people
QUALIFY place <= 10
