WITH movements AS (
    SELECT unnest([origin_id, destination_id]) AS station_id, unnest([started_at, ended_at]) AS moment,
           unnest([-1, 1]) AS change
    FROM (SELECT DISTINCT * FROM bike_trips)
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment)::BIGINT AS gained
    FROM movements WHERE station_id IS NOT NULL AND moment IS NOT NULL
), swings AS (
    SELECT station_id, moment::DATE, greatest(max(gained), 0) - least(min(gained), 0) AS swing FROM balances GROUP BY ALL
)
SELECT station_id, docks, count(*) AS active_days, sum((swing > docks)::INT)::BIGINT AS days_too_small,
       list(swing ORDER BY swing)[(9 * count(*) + 9) // 10] AS usual_swing,
       CASE WHEN docks IS NOT NULL THEN greatest(usual_swing - docks, 0) END AS docks_to_add
FROM swings LEFT JOIN (SELECT * FROM bike_docks WHERE docks >= 0) USING (station_id)
GROUP BY station_id, docks
