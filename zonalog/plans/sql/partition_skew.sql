WITH partitions AS (
    SELECT
        topic,
        msg_partition,
        count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
        count(DISTINCT msg_key) AS distinct_keys
    FROM zone_messages
    GROUP BY topic, msg_partition
),
top_keys AS (
    SELECT topic, msg_partition, hex(msg_key) AS top_key, count(*) AS key_messages
    FROM zone_messages
    WHERE msg_key IS NOT NULL
    GROUP BY topic, msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partitions.*, top_key, coalesce(key_messages, 0) AS top_key_messages
FROM partitions
LEFT JOIN top_keys USING (topic, msg_partition)
