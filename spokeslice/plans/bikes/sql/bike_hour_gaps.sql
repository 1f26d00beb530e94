WITH covered AS (
    SELECT DISTINCT scheme_id, date_trunc('hour', "timestamp") AS slot FROM bike_hours WHERE "timestamp" IS NOT NULL
), steps AS (
    SELECT *, lag(slot) OVER (PARTITION BY scheme_id ORDER BY slot) AS previous FROM covered
)
SELECT scheme_id, previous + INTERVAL 1 HOUR AS first_hour, slot - INTERVAL 1 HOUR AS last_hour,
       date_diff('hour', previous, slot) - 1 AS missing_hours
FROM steps
WHERE missing_hours > 0
