SELECT reading_id, scheme_id, "timestamp", cnt, t1, t2, hum, wind_speed,
       CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
            WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm' WHEN 26 THEN 'Snowfall'
       END AS weather,
       is_holiday, is_weekend, season
FROM bike_hours
