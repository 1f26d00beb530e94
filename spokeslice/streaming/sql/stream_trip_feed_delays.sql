WITH trips AS (
    SELECT DISTINCT trip_id, received_at, (epoch_us(received_at) - epoch_us(ended_at)) / 60e6 AS delay FROM bike_trips
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS trips, count(*) FILTER (delay > 60) AS slow_trips,
       avg(delay) AS mean_delay_minutes, max(delay) AS max_delay_minutes
FROM trips
GROUP BY ALL
