WITH pauses AS (
    SELECT
        group_id,
        lag(committed_at) OVER (PARTITION BY group_id ORDER BY committed_at) AS silent_from,
        committed_at AS silent_to
    FROM (SELECT DISTINCT group_id, committed_at FROM offset_commits)
)
SELECT
    *,
    (
        SELECT count(*)
        FROM zone_messages
        WHERE regexp_full_match(topic, 'datos-usuarios-zona[1-5]') AND msg_time > silent_from AND msg_time <= silent_to
    ) AS backlog
FROM pauses
WHERE silent_to > silent_from + INTERVAL 30 MINUTE
