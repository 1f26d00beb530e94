WITH trips AS (
    SELECT DISTINCT t.*, s.scheme_id FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.origin_id
), events AS (
    SELECT scheme_id, unnest([started_at, ended_at]) AS moment, unnest([1, -1]) AS change
    FROM trips WHERE ended_at > started_at AND scheme_id IS NOT NULL
), loads AS (
    SELECT *, sum(change) OVER (PARTITION BY scheme_id ORDER BY moment)::BIGINT AS in_use FROM events
)
SELECT scheme_id, moment::DATE AS ride_date, count(*) AS trips, max(in_use) AS peak_in_use,
       first(moment ORDER BY in_use DESC, moment) AS peak_at
FROM loads
WHERE change = 1
GROUP BY ALL
