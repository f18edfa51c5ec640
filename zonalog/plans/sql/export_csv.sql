SELECT * REPLACE (
    coalesce(demo_id, '') AS demo_id,
    coalesce(topic_destino, '') AS topic_destino,
    coalesce(zona, '') AS zona,
    coalesce(nombre, '') AS nombre,
    coalesce(apellido, '') AS apellido,
    coalesce(genero, '') AS genero,
    coalesce(ciudad, '') AS ciudad,
    coalesce(estado, '') AS estado,
    coalesce(ocupacion, '') AS ocupacion,
    coalesce(nivel_estudios, '') AS nivel_estudios,
    coalesce(fecha_registro, '') AS fecha_registro
)
FROM personas_demo
