WITH steps AS (
    SELECT
        group_id, topic, msg_partition, committed_at,
        lag(next_offset) OVER (
            PARTITION BY group_id, topic, msg_partition ORDER BY committed_at, next_offset
        ) AS from_offset,
        next_offset AS to_offset
    FROM (SELECT DISTINCT * FROM offset_commits)
)
SELECT
    *,
    (
        SELECT count(*)
        FROM zone_messages AS m
        WHERE m.topic = steps.topic AND m.msg_partition = steps.msg_partition
            AND msg_offset >= to_offset AND msg_offset < from_offset
    ) AS replayed
FROM steps
WHERE to_offset < from_offset
