WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), cells AS (
    SELECT scheme_id, "timestamp", epoch_us("timestamp") AS t, name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT *, unnest(['t1', 't2', 'hum', 'wind_speed']) AS name, unnest([t1, t2, hum, wind_speed]) AS raw
          FROM current_readings)
), known AS (
    SELECT * FROM cells WHERE x IS NOT NULL
), mended AS (
    SELECT c.*, coalesce(c.x, round(a.x + (b.x - a.x) * ((c.t - a.t) / nullif(b.t - a.t, 0)), 9)) AS y
    FROM cells c
    ASOF LEFT JOIN known a ON a.scheme_id = c.scheme_id AND a.name = c.name AND c.t >= a.t
    ASOF LEFT JOIN known b ON b.scheme_id = c.scheme_id AND b.name = c.name AND c.t <= b.t
)
SELECT scheme_id, "timestamp", max(y) FILTER (name = 't1') AS t1, max(y) FILTER (name = 't2') AS t2,
       max(y) FILTER (name = 'hum') AS hum, max(y) FILTER (name = 'wind_speed') AS wind_speed,
       (count(y) - count(x))::INT AS filled
FROM mended
GROUP BY ALL
