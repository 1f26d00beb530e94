WITH counts AS (
    SELECT 'weather_code' AS column_name, weather_code AS code, count(*) AS readings,
           CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
                WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm' WHEN 26 THEN 'Snowfall'
           END AS label
    FROM bike_hours WHERE NOT isnan(weather_code) GROUP BY weather_code
    UNION ALL
    SELECT 'season', season, count(*),
           CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer' WHEN 2 THEN 'autumn' WHEN 3 THEN 'winter'
           END
    FROM bike_hours WHERE NOT isnan(season) GROUP BY season
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY readings DESC, code)::INT AS place,
       code, readings, label
FROM counts
