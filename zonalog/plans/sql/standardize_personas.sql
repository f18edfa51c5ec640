WITH plain AS (
    SELECT DISTINCT
        *,
        lower(strip_accents(regexp_replace(zona, '[\s\pZ]', '', 'g'))) AS plain_zona,
        lower(strip_accents(regexp_replace(genero, '[\s\pZ]', '', 'g'))) AS plain_genero,
        lower(strip_accents(regexp_replace(estado, '[\s\pZ]', '', 'g'))) AS plain_estado,
        lower(strip_accents(regexp_replace(ocupacion, '[\s\pZ]', '', 'g'))) AS plain_ocupacion,
        lower(strip_accents(regexp_replace(nivel_estudios, '[\s\pZ]', '', 'g'))) AS plain_nivel_estudios
    FROM personas_demo
)
SELECT
    demo_id,
    id_persona,
    CASE WHEN regexp_full_match(plain_zona, '(datos-usuarios-)?zona[1-5]') THEN right(plain_zona, 5) END AS zona,
    CASE WHEN plain_genero IN ('m', 'f') THEN upper(plain_genero) END AS genero,
    list_filter(
        ['Aguascalientes', 'Jalisco', 'Zacatecas', 'Guanajuato', 'Queretaro',
            'Nuevo Leon', 'Puebla', 'Yucatan', 'CDMX', 'Chihuahua'],
        lambda known: lower(replace(known, ' ', '')) = plain_estado
    )[1] AS estado,
    list_filter(
        ['Desarrollador', 'Ingeniero', 'Medico', 'Administrador', 'Contador',
            'Abogado', 'Disenador', 'Docente', 'Analista de datos', 'Tecnico de soporte'],
        lambda known: lower(replace(known, ' ', '')) = plain_ocupacion
    )[1] AS ocupacion,
    list_filter(
        ['Bachillerato', 'Licenciatura', 'Maestria', 'Doctorado', 'Tecnico superior'],
        lambda known: lower(replace(known, ' ', '')) = plain_nivel_estudios
    )[1] AS nivel_estudios,
    CASE WHEN edad > 0 THEN edad END AS edad,
    CASE WHEN antiguedad_anos > 0 THEN antiguedad_anos END AS antiguedad_anos,
    CASE WHEN ingreso_mensual > 0 THEN ingreso_mensual END AS ingreso_mensual,
    CASE
        WHEN regexp_full_match(fecha_registro, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND fecha_registro NOT LIKE '0000%'
        THEN try_cast(fecha_registro AS TIMESTAMP)
    END AS registered_at
FROM plain
