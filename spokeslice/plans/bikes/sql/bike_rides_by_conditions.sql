WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
), labelled AS (
    SELECT cnt,
           CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer' WHEN 2 THEN 'autumn' WHEN 3 THEN 'winter'
                ELSE 'unknown' END AS season_label,
           CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
                WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm' WHEN 26 THEN 'Snowfall'
                ELSE 'unknown' END AS weather_label,
           CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend' ELSE 'workday' END AS day_label
    FROM counted
)
SELECT coalesce(season_label, 'all') AS season, coalesce(weather_label, 'all') AS weather,
       coalesce(day_label, 'all') AS day_type, count(*) AS readings, sum(cnt)::BIGINT AS rides, avg(cnt) AS mean_rides
FROM labelled
GROUP BY CUBE (season_label, weather_label, day_label)
HAVING count(*) > 0
