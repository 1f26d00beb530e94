WITH movements AS (
    SELECT unnest([origin_id, destination_id]) AS station_id, unnest([started_at, ended_at]) AS moment,
           unnest([-1, 1]) AS change
    FROM (SELECT DISTINCT * FROM bike_trips)
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment)::BIGINT AS gained
    FROM movements WHERE station_id IS NOT NULL AND moment IS NOT NULL
), needs AS (
    SELECT station_id, moment::DATE, greatest(-min(gained), 0) AS bikes, greatest(max(gained), 0) AS docks
    FROM balances GROUP BY ALL
)
SELECT station_id, count(*) AS active_days,
       list(bikes ORDER BY bikes)[(9 * count(*) + 9) // 10] AS usual_bikes, max(bikes) AS most_bikes,
       list(docks ORDER BY docks)[(9 * count(*) + 9) // 10] AS usual_docks, max(docks) AS most_docks
FROM needs
GROUP BY station_id
