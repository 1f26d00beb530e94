WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
), daily AS (
    SELECT scheme_id, "timestamp"::DATE AS ride_date, count(*) AS readings, sum(cnt)::BIGINT AS rides
    FROM counted GROUP BY ALL
)
SELECT d.*, avg(e.rides) FILTER (e.ride_date > d.ride_date - 7) AS average_7, avg(e.rides) AS average_28,
       count(*)::INT AS days_28
FROM daily d JOIN daily e ON e.scheme_id = d.scheme_id AND e.ride_date BETWEEN d.ride_date - 27 AND d.ride_date
GROUP BY ALL
