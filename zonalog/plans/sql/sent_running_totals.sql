SELECT
    run_id,
    id_persona,
    count(*) FILTER (topic = 'datos-usuarios-zona1') OVER so_far AS zona1,
    count(*) FILTER (topic = 'datos-usuarios-zona2') OVER so_far AS zona2,
    count(*) FILTER (topic = 'datos-usuarios-zona3') OVER so_far AS zona3,
    count(*) FILTER (topic = 'datos-usuarios-zona4') OVER so_far AS zona4,
    count(*) FILTER (topic = 'datos-usuarios-zona5') OVER so_far AS zona5
FROM (SELECT DISTINCT * FROM send_log)
WINDOW so_far AS (PARTITION BY run_id ORDER BY id_persona)
QUALIFY id_persona > 0 AND id_persona % 1000 = 0
