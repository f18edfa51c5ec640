WITH current_commits AS (
    SELECT group_id, topic, msg_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
beside AS (
    SELECT *, msg_offset >= next_offset AS is_pending
    FROM (SELECT DISTINCT group_id FROM offset_commits)
    JOIN zone_messages ON regexp_full_match(topic, 'datos-usuarios-zona[1-5]')
    LEFT JOIN current_commits USING (group_id, topic, msg_partition)
)
SELECT
    group_id,
    topic,
    msg_partition,
    next_offset AS committed_offset,
    max(msg_offset) + 1 AS end_offset,
    CASE WHEN next_offset IS NOT NULL THEN greatest(max(msg_offset) + 1 - next_offset, 0) END AS offset_lag,
    sum(is_pending::INT)::BIGINT AS pending,
    min(msg_time) FILTER (is_pending) AS oldest_pending
FROM beside
GROUP BY group_id, topic, msg_partition, next_offset
