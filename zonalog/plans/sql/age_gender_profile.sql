SELECT
    zona,
    CASE
        WHEN edad BETWEEN 18 AND 24 THEN '18-24'
        WHEN edad BETWEEN 25 AND 34 THEN '25-34'
        WHEN edad BETWEEN 35 AND 44 THEN '35-44'
        WHEN edad BETWEEN 45 AND 54 THEN '45-54'
        WHEN edad BETWEEN 55 AND 65 THEN '55-65'
        ELSE 'other'
    END AS age_band,
    count(*) FILTER (genero = 'M') AS men,
    count(*) FILTER (genero = 'F') AS women,
    count(*) FILTER (genero IS NULL OR genero NOT IN ('M', 'F')) AS unstated,
    count(*) / sum(count(*)) OVER (PARTITION BY zona) AS zone_share,
    avg(activo::INT) AS active_share
FROM personas_demo
GROUP BY zona, age_band
