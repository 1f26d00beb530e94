WITH trips AS (
    SELECT DISTINCT t.*, s.scheme_id FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.origin_id
), usable AS (
    SELECT *, CASE WHEN isodow(started_at) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
           hour(started_at)::INT AS peak_hour
    FROM trips WHERE started_at IS NOT NULL AND destination_id IS NOT NULL AND scheme_id IS NOT NULL
), peaks AS (
    SELECT scheme_id, day_type, sum(count(*)) OVER (PARTITION BY scheme_id, day_type)::BIGINT AS trips, peak_hour,
           count(*) AS peak_hour_trips
    FROM usable GROUP BY scheme_id, day_type, peak_hour
    QUALIFY row_number() OVER (PARTITION BY scheme_id, day_type ORDER BY count(*) DESC, peak_hour) = 1
), routes AS (
    SELECT scheme_id, day_type, origin_id, destination_id, count(*) AS route_trips
    FROM usable GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY scheme_id, day_type ORDER BY count(*) DESC, origin_id, destination_id) = 1
)
SELECT peaks.*, origin_id, destination_id, o.station_name AS origin_name, d.station_name AS destination_name,
       route_trips
FROM peaks
JOIN routes USING (scheme_id, day_type)
LEFT JOIN bike_stations o ON o.station_id = origin_id
LEFT JOIN bike_stations d ON d.station_id = destination_id
