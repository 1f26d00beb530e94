WITH trips AS (
    SELECT DISTINCT t.*, s.scheme_id FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.origin_id
), windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trips WHERE scheme_id IS NOT NULL AND received_at <= started_at + INTERVAL 24 HOUR
)
SELECT scheme_id, window_start, count(*) AS departures, count(*) - count(rider_id) AS casual_departures
FROM windows
GROUP BY ALL
