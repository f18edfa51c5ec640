WITH checked(field_name, value, is_allowed) AS (
    SELECT 'id_persona', id_persona::VARCHAR, id_persona >= 1 FROM personas_demo
    UNION ALL
    SELECT 'topic_destino', topic_destino::VARCHAR,
        regexp_full_match(topic_destino, 'datos-usuarios-zona[1-5]')
    FROM personas_demo
    UNION ALL
    SELECT 'zona', zona::VARCHAR, regexp_full_match(zona, 'zona[1-5]') FROM personas_demo
    UNION ALL
    SELECT 'edad', edad::VARCHAR, edad BETWEEN 18 AND 65 FROM personas_demo
    UNION ALL
    SELECT 'genero', genero::VARCHAR, genero IN ('M', 'F') FROM personas_demo
    UNION ALL
    SELECT 'estado', estado::VARCHAR,
        estado IN ['Aguascalientes', 'Jalisco', 'Zacatecas', 'Guanajuato', 'Queretaro',
            'Nuevo Leon', 'Puebla', 'Yucatan', 'CDMX', 'Chihuahua']
    FROM personas_demo
    UNION ALL
    SELECT 'ocupacion', ocupacion::VARCHAR,
        ocupacion IN ['Desarrollador', 'Ingeniero', 'Medico', 'Administrador', 'Contador',
            'Abogado', 'Disenador', 'Docente', 'Analista de datos', 'Tecnico de soporte']
    FROM personas_demo
    UNION ALL
    SELECT 'nivel_estudios', nivel_estudios::VARCHAR,
        nivel_estudios IN ['Bachillerato', 'Licenciatura', 'Maestria', 'Doctorado', 'Tecnico superior']
    FROM personas_demo
    UNION ALL
    SELECT 'ingreso_mensual', ingreso_mensual::VARCHAR, ingreso_mensual BETWEEN 8000 AND 65000 FROM personas_demo
    UNION ALL
    SELECT 'antiguedad_anos', antiguedad_anos::VARCHAR, antiguedad_anos BETWEEN 1 AND 15 FROM personas_demo
    UNION ALL
    SELECT 'fecha_registro', fecha_registro::VARCHAR,
        CASE
            WHEN regexp_full_match(fecha_registro, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND fecha_registro NOT LIKE '0000%'
            THEN try_cast(fecha_registro AS TIMESTAMP)
        END IS NOT NULL
    FROM personas_demo
)
SELECT
    field_name,
    count(*) - count(value) AS null_values,
    count(value) FILTER (is_allowed) AS valid_values,
    count(value) FILTER (NOT is_allowed) AS invalid_values,
    count(DISTINCT value) FILTER (NOT is_allowed) AS distinct_invalid
FROM checked
GROUP BY field_name
