SELECT reading_id, scheme_id,
       CASE WHEN "timestamp" IS NULL THEN 'no_time'
            WHEN "timestamp" <> date_trunc('hour', "timestamp") THEN 'off_hour'
            WHEN reading_id < max(reading_id) OVER (PARTITION BY scheme_id, "timestamp") THEN 'superseded'
            WHEN cnt IS NULL OR cnt < 0 THEN 'bad_count'
            WHEN (isfinite(t1) AND isfinite(t2) AND isfinite(hum) AND isfinite(wind_speed)) IS NOT TRUE
                THEN 'missing_measure'
            WHEN hum < 0 OR hum > 100 THEN 'bad_humidity'
            WHEN (weather_code IN (1, 2, 3, 4, 7, 10, 26)) IS NOT TRUE THEN 'unknown_weather'
            WHEN (season IN (0, 1, 2, 3)) IS NOT TRUE THEN 'unknown_season'
            ELSE 'ok'
       END AS outcome
FROM bike_hours
