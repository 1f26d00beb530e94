WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
), members AS (
    SELECT scheme_id, hour("timestamp")::INT AS hour_of_day, cnt,
           unnest(['all', 'season', 'weather', 'day_type']) AS dimension,
           unnest([
               'all',
               CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer' WHEN 2 THEN 'autumn' WHEN 3 THEN 'winter'
                    ELSE 'unknown' END,
               CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
                    WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm'
                    WHEN 26 THEN 'Snowfall'
                    ELSE 'unknown' END,
               CASE is_weekend WHEN 1 THEN 'weekend' WHEN 0 THEN 'weekday' ELSE 'unknown' END
           ]) AS member
    FROM counted
)
SELECT scheme_id, dimension, member,
       row_number() OVER (PARTITION BY scheme_id, dimension, member ORDER BY avg(cnt) DESC, hour_of_day)::INT AS place,
       hour_of_day, count(*) AS readings, avg(cnt) AS mean_rides
FROM members
GROUP BY scheme_id, dimension, member, hour_of_day
QUALIFY place <= 3
