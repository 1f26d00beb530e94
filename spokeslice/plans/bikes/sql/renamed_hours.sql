SELECT reading_id, scheme_id, "timestamp" AS "time", cnt AS "count", t1 AS temp_real_C, t2 AS temp_feels_like_C,
       hum AS humidity_percent, wind_speed AS wind_speed_kph, weather_code AS weather, is_holiday, is_weekend, season
FROM bike_hours
