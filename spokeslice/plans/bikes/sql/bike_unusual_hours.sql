WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
), grouped AS (
    SELECT *, hour("timestamp") AS hour_of_day, coalesce(is_holiday = 1 OR is_weekend = 1, false) AS day_off
    FROM counted
), centred AS (
    SELECT *, median(cnt) OVER peers AS usual_rides, count(*) OVER peers AS peer_count
    FROM grouped WINDOW peers AS (PARTITION BY scheme_id, hour_of_day, day_off)
), scaled AS (
    SELECT *, median(abs(cnt - usual_rides)) OVER (PARTITION BY scheme_id, hour_of_day, day_off) AS spread FROM centred
)
SELECT scheme_id, "timestamp", cnt AS rides, usual_rides, spread, (cnt - usual_rides) / nullif(spread, 0) AS deviation
FROM scaled
WHERE peer_count >= 8 AND abs(deviation) > 5
