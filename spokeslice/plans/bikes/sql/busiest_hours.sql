WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
)
SELECT row_number() OVER (ORDER BY mean_rides DESC, hour_of_day)::INT AS place, *
FROM (SELECT hour("timestamp")::INT AS hour_of_day, count(*) AS readings, avg(cnt) AS mean_rides
      FROM counted GROUP BY 1)
QUALIFY place <= 3
