WITH topics AS (
    SELECT
        topic,
        CASE
            WHEN regexp_full_match(topic, 'datos-usuarios-zona[1-5]') THEN right(topic, 5) ELSE 'zona-desconocida'
        END AS zona,
        count(*) AS messages
    FROM zone_messages
    GROUP BY topic
)
SELECT *, sum(messages) OVER (PARTITION BY zona)::BIGINT AS zone_total FROM topics
