WITH prepared AS (
    SELECT reading_id, scheme_id, "timestamp" AS "time", cnt AS "count", t1 AS temp_real_C, t2 AS temp_feels_like_C,
           hum / 100 AS humidity_percent, wind_speed AS wind_speed_kph,
           CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
                WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm' WHEN 26 THEN 'Snowfall'
           END AS weather,
           is_holiday, is_weekend,
           CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer' WHEN 2 THEN 'autumn' WHEN 3 THEN 'winter'
           END AS season
    FROM bike_hours
), profile (column_name, "position", data_type, non_missing) AS (
    SELECT 'reading_id', 0, 'bigint', count("reading_id") FROM prepared
    UNION ALL
    SELECT 'scheme_id', 1, 'bigint', count("scheme_id") FROM prepared
    UNION ALL
    SELECT 'time', 2, 'timestamp_ntz', count("time") FROM prepared
    UNION ALL
    SELECT 'count', 3, 'bigint', count("count") FROM prepared
    UNION ALL
    SELECT 'temp_real_C', 4, 'double', count("temp_real_C") FILTER (NOT isnan(temp_real_C)) FROM prepared
    UNION ALL
    SELECT 'temp_feels_like_C', 5, 'double', count("temp_feels_like_C") FILTER (NOT isnan(temp_feels_like_C))
    FROM prepared
    UNION ALL
    SELECT 'humidity_percent', 6, 'double', count("humidity_percent") FILTER (NOT isnan(humidity_percent)) FROM prepared
    UNION ALL
    SELECT 'wind_speed_kph', 7, 'double', count("wind_speed_kph") FILTER (NOT isnan(wind_speed_kph)) FROM prepared
    UNION ALL
    SELECT 'weather', 8, 'string', count("weather") FROM prepared
    UNION ALL
    SELECT 'is_holiday', 9, 'double', count("is_holiday") FILTER (NOT isnan(is_holiday)) FROM prepared
    UNION ALL
    SELECT 'is_weekend', 10, 'double', count("is_weekend") FILTER (NOT isnan(is_weekend)) FROM prepared
    UNION ALL
    SELECT 'season', 11, 'string', count("season") FROM prepared
)
SELECT *, (SELECT count(*) FROM bike_hours) AS row_count, 12 AS column_count FROM profile
