WITH trips AS (
    SELECT DISTINCT t.*, s.scheme_id FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.origin_id
), readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scheme_id, "timestamp" ORDER BY reading_id DESC) = 1
), matches AS (
    SELECT trip_id, reading_id, t1, wind_speed, weather_code
    FROM trips t ASOF JOIN readings r ON r.scheme_id = t.scheme_id AND started_at >= r."timestamp"
    WHERE r."timestamp" >= started_at - INTERVAL 3 HOUR
)
SELECT trip_id, scheme_id, reading_id, CASE WHEN NOT isnan(t1) THEN t1 END AS temp_real_C,
       CASE WHEN NOT isnan(wind_speed) THEN wind_speed END AS wind_speed_kph,
       CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
            WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm' WHEN 26 THEN 'Snowfall'
       END AS weather
FROM trips LEFT JOIN matches USING (trip_id)
