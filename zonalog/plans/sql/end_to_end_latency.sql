WITH delays AS (
    SELECT
        group_id,
        msg_time::DATE AS msg_date,
        (epoch_us(min(committed_at) FILTER (next_offset > msg_offset)) - epoch_us(msg_time)) / 1e6 AS delay
    FROM zone_messages JOIN offset_commits USING (topic, msg_partition)
    WHERE regexp_full_match(topic, 'datos-usuarios-zona[1-5]')
    GROUP BY group_id, topic, msg_partition, msg_offset, msg_time
    HAVING min(next_offset) <= msg_offset
), days AS (
    SELECT
        group_id, msg_date, count(delay) AS saved, count(*) - count(delay) AS unsaved,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS ordered
    FROM delays
    GROUP BY ALL
)
SELECT
    group_id, msg_date, saved, unsaved,
    ordered[(saved * 50 + 99) // 100] AS p50_seconds,
    ordered[(saved * 95 + 99) // 100] AS p95_seconds,
    ordered[(saved * 99 + 99) // 100] AS p99_seconds,
    ordered[saved] AS max_seconds
FROM days
