WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
)
SELECT scheme_id, "timestamp"::DATE AS ride_date, count(*) AS readings, sum(cnt)::BIGINT AS rides,
       max(t1) FILTER (isfinite(t1)) AS max_temp_real_C, avg(hum / 100) FILTER (isfinite(hum)) AS mean_humidity_percent,
       count(*) FILTER (weather_code IN (7, 10, 26)) AS wet_readings
FROM counted
GROUP BY ALL
