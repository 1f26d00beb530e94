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
)
SELECT row_number() OVER (ORDER BY reading_id) - 1 AS row_index, * FROM prepared
