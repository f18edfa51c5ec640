WITH joined AS (
    SELECT
        demo_id,
        lower(regexp_replace(consumer_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS subscriber,
        min(joined_at) AS joined_at
    FROM subscribers
    GROUP BY ALL
),
beside AS (
    SELECT
        *,
        min(msg_offset) FILTER (msg_time >= joined_at) OVER (
            PARTITION BY demo_id, subscriber, topic, msg_partition
        ) AS first_offset
    FROM joined
    JOIN zone_messages ON regexp_full_match(topic, 'datos-usuarios-zona[1-5]')
)
SELECT
    demo_id, subscriber, topic, msg_partition, first_offset,
    count(*) FILTER (msg_offset >= first_offset) AS received,
    count(*) - count(*) FILTER (msg_offset >= first_offset) AS skipped
FROM beside
GROUP BY ALL
