WITH dated AS (
    SELECT
        zona,
        CASE
            WHEN regexp_full_match(fecha_registro, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND fecha_registro NOT LIKE '0000%'
            THEN try_cast(fecha_registro AS TIMESTAMP)
        END::DATE AS reg_date
    FROM (SELECT DISTINCT * FROM personas_demo)
)
SELECT
    zona,
    reg_date,
    count(*) AS registrations,
    sum(count(*)) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS last_7_days,
    sum(count(*)) OVER by_day::BIGINT AS running_total
FROM dated
WHERE reg_date IS NOT NULL
GROUP BY zona, reg_date
WINDOW by_day AS (PARTITION BY zona ORDER BY reg_date)
