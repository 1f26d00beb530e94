WITH trips AS (
    SELECT DISTINCT t.*, s.scheme_id FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.origin_id
)
SELECT scheme_id,
       row_number() OVER (PARTITION BY scheme_id ORDER BY count(*) DESC, origin_id, destination_id)::INT AS place,
       origin_id, destination_id, count(*) AS trips, avg((rider_id IS NULL)::INT) AS casual_share,
       median((epoch_us(ended_at) - epoch_us(started_at)) / 6e7) FILTER (ended_at > started_at) AS median_minutes
FROM trips
WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL
GROUP BY scheme_id, origin_id, destination_id
QUALIFY place <= 10
