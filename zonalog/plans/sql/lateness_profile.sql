WITH timed AS (
    SELECT
        topic,
        epoch_us(max(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
            - epoch_us(msg_time) AS late
    FROM zone_messages
    WHERE regexp_full_match(topic, 'datos-usuarios-zona[1-5]')
),
topics AS (SELECT topic, count(*) AS messages, list(late // 1000000 ORDER BY late) AS sorted FROM timed GROUP BY topic)
SELECT
    topic,
    messages,
    sorted[(messages * 9 + 9) // 10] AS p90,
    sorted[(messages * 99 + 99) // 100] AS p99,
    sorted[(messages * 999 + 999) // 1000] AS p999,
    sorted[messages] AS worst
FROM topics
