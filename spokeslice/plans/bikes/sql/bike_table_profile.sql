WITH profile (column_name, "position", data_type, non_missing) AS (
    SELECT 'timestamp', 0, 'timestamp_ntz', count("timestamp") FROM bike_hours
    UNION ALL
    SELECT 'cnt', 1, 'bigint', count("cnt") FROM bike_hours
    UNION ALL
    SELECT 't1', 2, 'double', count("t1") FILTER (NOT isnan(t1)) FROM bike_hours
    UNION ALL
    SELECT 't2', 3, 'double', count("t2") FILTER (NOT isnan(t2)) FROM bike_hours
    UNION ALL
    SELECT 'hum', 4, 'double', count("hum") FILTER (NOT isnan(hum)) FROM bike_hours
    UNION ALL
    SELECT 'wind_speed', 5, 'double', count("wind_speed") FILTER (NOT isnan(wind_speed)) FROM bike_hours
    UNION ALL
    SELECT 'weather_code', 6, 'double', count("weather_code") FILTER (NOT isnan(weather_code)) FROM bike_hours
    UNION ALL
    SELECT 'is_holiday', 7, 'double', count("is_holiday") FILTER (NOT isnan(is_holiday)) FROM bike_hours
    UNION ALL
    SELECT 'is_weekend', 8, 'double', count("is_weekend") FILTER (NOT isnan(is_weekend)) FROM bike_hours
    UNION ALL
    SELECT 'season', 9, 'double', count("season") FILTER (NOT isnan(season)) FROM bike_hours
)
SELECT *, (SELECT count(*) FROM bike_hours) AS row_count, 10 AS column_count FROM profile
