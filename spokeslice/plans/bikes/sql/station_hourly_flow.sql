WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
), movements AS (
    SELECT origin_id AS station_id, hour(started_at)::INT AS hour_of_day, -1 AS change FROM trips
    UNION ALL
    SELECT destination_id, hour(ended_at)::INT, 1 FROM trips
)
SELECT station_id, hour_of_day, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       sum(change)::BIGINT AS net_flow,
       sum(sum(change)) OVER (PARTITION BY station_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM movements
WHERE station_id IS NOT NULL AND hour_of_day IS NOT NULL
GROUP BY 1, 2
