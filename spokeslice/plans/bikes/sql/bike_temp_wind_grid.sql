WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
)
SELECT scheme_id, floor(t1 / 2) * 2 AS temp_from, floor(wind_speed / 5) * 5 AS wind_from, count(*) AS readings,
       sum(cnt)::BIGINT AS rides, avg(cnt) AS mean_rides,
       sum(cnt) / nullif(sum(sum(cnt)) OVER (PARTITION BY scheme_id), 0) AS ride_share
FROM counted
WHERE isfinite(t1) AND isfinite(wind_speed)
GROUP BY 1, 2, 3
