WITH current_commits AS (
    SELECT group_id, topic, msg_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
horizons AS (
    SELECT topic, msg_partition, group_id AS slowest_group, next_offset AS horizon
    FROM current_commits
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY next_offset, group_id) = 1
)
SELECT
    topic,
    msg_partition,
    slowest_group,
    horizon,
    count(*) FILTER (msg_offset < horizon) AS expirable_messages,
    coalesce(sum(octet_length(msg_value)) FILTER (msg_offset < horizon), 0)::BIGINT AS expirable_bytes,
    count(*) FILTER (horizon IS NULL OR msg_offset >= horizon) AS needed_messages
FROM zone_messages
LEFT JOIN horizons USING (topic, msg_partition)
WHERE regexp_full_match(topic, 'datos-usuarios-zona[1-5]')
GROUP BY ALL
