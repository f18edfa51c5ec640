SELECT
    'INSERT INTO personas_demo (id_persona, demo_id, topic_destino, zona, nombre, apellido, edad, genero, '
    || 'ciudad, estado, ocupacion, nivel_estudios, ingreso_mensual, antiguedad_anos, activo, fecha_registro) VALUES ('
    || concat_ws(
        ', ',
        coalesce(id_persona::VARCHAR, 'NULL'),
        coalesce('''' || replace(demo_id, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(topic_destino, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(zona, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(nombre, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(apellido, '''', '''''') || '''', 'NULL'),
        coalesce(edad::VARCHAR, 'NULL'),
        coalesce('''' || replace(genero, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(ciudad, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(estado, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(ocupacion, '''', '''''') || '''', 'NULL'),
        coalesce('''' || replace(nivel_estudios, '''', '''''') || '''', 'NULL'),
        coalesce(ingreso_mensual::VARCHAR, 'NULL'),
        coalesce(antiguedad_anos::VARCHAR, 'NULL'),
        CASE WHEN activo THEN '1' ELSE '0' END,
        coalesce('''' || replace(fecha_registro, '''', '''''') || '''', 'NULL')
    )
    || ');' AS sql_text
FROM personas_demo
