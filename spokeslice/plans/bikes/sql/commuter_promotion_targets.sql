WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
    WHERE isodow(started_at) <= 5 AND rider_id IS NOT NULL AND origin_id <> destination_id
), main_routes AS (
    SELECT rider_id, origin_id, destination_id, count(*) AS route_trips, count(DISTINCT started_at::DATE) AS route_days,
           count(*) / sum(count(*)) OVER (PARTITION BY rider_id) AS route_share
    FROM trips GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY count(*) DESC, origin_id, destination_id) = 1
), route_hours AS (
    SELECT rider_id, origin_id, destination_id, hour(started_at)::INT AS hour_of_day, count(*) AS n FROM trips
    GROUP BY ALL
)
SELECT main_routes.*, first(hour_of_day ORDER BY n DESC, hour_of_day) AS usual_hour
FROM main_routes JOIN route_hours USING (rider_id, origin_id, destination_id)
WHERE route_days >= 3 AND route_share >= 0.5
GROUP BY ALL
