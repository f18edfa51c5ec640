WITH routed AS (
    SELECT *, (id_persona % 5 + 9) % 5 + 1 AS n FROM person_outbox WHERE id_persona IS NOT NULL
)
SELECT
    'datos-usuarios-zona' || n AS topic,
    id_persona::VARCHAR AS msg_key,
    id_persona,
    demo_id,
    'datos-usuarios-zona' || n AS topic_destino,
    'zona' || n AS zona,
    nombre, apellido, edad, genero, ciudad, estado, ocupacion, nivel_estudios,
    CASE WHEN isfinite(ingreso_mensual) THEN ingreso_mensual END AS ingreso_mensual,
    antiguedad_anos, activo, fecha_registro
FROM routed
