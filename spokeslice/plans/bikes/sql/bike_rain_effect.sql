WITH readings AS (
    SELECT *, weather_code IN (7, 10, 26) AS wet, coalesce(is_holiday = 1 OR is_weekend = 1, false) AS day_off
    FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scheme_id, "timestamp" ORDER BY reading_id DESC) = 1
), compared AS (
    SELECT *, avg(cnt) FILTER (NOT wet)
              OVER (PARTITION BY scheme_id, date_trunc('month', "timestamp"), hour("timestamp"), day_off) AS dry_mean
    FROM readings WHERE cnt >= 0 AND weather_code IN (1, 2, 3, 4, 7, 10, 26)
)
SELECT scheme_id, count(*) AS wet_hours, sum(cnt)::BIGINT AS wet_rides, sum(dry_mean) AS rides_if_dry,
       1 - sum(cnt) / nullif(sum(dry_mean), 0) AS lost_share
FROM compared
WHERE wet AND dry_mean IS NOT NULL
GROUP BY ALL
