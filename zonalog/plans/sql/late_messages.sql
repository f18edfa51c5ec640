WITH timed AS (
    SELECT
        topic, msg_partition, msg_offset, msg_time,
        max(msg_time) OVER (
            PARTITION BY topic, msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM zone_messages
    WHERE regexp_full_match(topic, 'datos-usuarios-zona[1-5]')
)
SELECT *, (epoch_us(newest_before) - epoch_us(msg_time)) // 1000000 AS late_seconds
FROM timed
WHERE msg_time < newest_before - INTERVAL 10 MINUTE
